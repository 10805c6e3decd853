"""Replace personal data in texts by surrogates of the same kind and form.

Mail addresses, phone numbers, IP addresses, payment card numbers and names
after a title are found in whole texts. Each gets a keyed replacement that
keeps its format, its script and its gender, the same one everywhere, so
mentions of one person or account still belong together. A name's gender is
the one that titles tell most often over the whole corpus, and a phone number
is the same with and without its country code.
All replacements of the corpus are checked against each other and against the
originals. Where two would coincide, one of them moves on to its next choice,
until all are distinct.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.jobs.tables import load
from sluice.llm.tables import pick, saved
from sluice.llm.words import slices

MAIL, PHONE, ADDRESS, CARD, FEMALE, MALE, PERSON = "mail", "phone", "ip", "card", "female name", "male name", "name"

#: Titles before a name, with the gender they tell.
TITLES = {
    "Mr": MALE, "Mrs": FEMALE, "Ms": FEMALE, "Miss": FEMALE, "Dr": PERSON, "Prof": PERSON,
    "Herr": MALE, "Herrn": MALE, "Frau": FEMALE, "Monsieur": MALE, "Madame": FEMALE, "Mme": FEMALE,
    "Señor": MALE, "Señora": FEMALE, "Господин": MALE, "Госпожа": FEMALE, "Κύριος": MALE, "Κυρία": FEMALE,
}
#: Consonants, vowels and the last letter of a female and a male name, by a script's first letter.
SCRIPTS = {"A": ("bdfgklmnprstv", "aeiou", "a", "o"), "А": ("бвгдзклмнпрст", "аеиоу", "а", "н"), "Α": ("βγδκλμνπρστ", "αεηιου", "α", "ς")}

UPPER, LOWER = "A-ZÀ-ÖØ-ÞА-ЯΑ-ΩΆΈΉΊΌΎΏ", "a-zß-öø-ÿа-яёα-ωάέήίόύώ"
NAME_PART = rf"[{UPPER}][{LOWER}]+(?:[-'’][{UPPER}][{LOWER}]+)*"
MAIL_TEXT = re.compile(r"(?<![\w.+%-])[\w+%-]+(?:\.[\w+%-]+)*@[^\W_](?:[\w-]*[^\W_])?(?:\.[^\W_](?:[\w-]*[^\W_])?)+")
NAME_TEXT = re.compile(rf"\b({'|'.join(TITLES)})\.? ({NAME_PART}(?: {NAME_PART})?)")
DIGIT = re.compile(r"\d")
PHONE_FORM = (
    r"(?<![\w.+-])(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?)\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}"
    r"|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|0\d{1,4}[ .-]\d{3,4}[ .-]\d{3,4})(?![\w]|-\d)"
)
PHONE_TEXT = re.compile(PHONE_FORM)
NUMBER_TEXT = re.compile(
    r"(?<![\w.])(?P<ip>\d{1,3}(?:\.\d{1,3}){3})(?![\w]|\.\d)"
    r"|(?<![\w.-])(?P<card>\d(?:[ -]?\d){12,18})(?![\w]|-\d)"
    rf"|{PHONE_FORM}"
)
FIRST_DIGITS = re.compile(r"\D*\d+")
#: The groups in which cards are printed; only the last may be short.
CARD_GROUPS = re.compile(r"\d{4,}(?:[ -]\d{4,})*(?:[ -]\d{1,3})?")


def _valid_card(digits: str) -> bool:
    """Whether the check digit (Luhn) is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _is_card(text: str) -> bool:
    """Whether digits in groups are a card number, and not a phone number beside another number whose check digit is right by chance."""
    return _valid_card(re.sub(r"\D", "", text)) and bool(CARD_GROUPS.fullmatch(text) or not PHONE_TEXT.search(text))


def _numbers(text: str) -> Iterator[tuple[int, int, str, str]]:
    """`start, end, kind, value` of the addresses, card and phone numbers in a text.

    Other numbers may follow a card or phone number, or stand before it, with
    just a space between.
    """
    at = 0
    while m := NUMBER_TEXT.search(text, at):
        start, at = m.start(), 0
        if m["ip"] and all(int(x) < 256 for x in m[0].split(".")):
            at = m.end()
            yield start, at, ADDRESS, m[0]
        elif m["card"]:
            card = m[0]
            while len(digits := re.sub(r"\D", "", card)) >= 13 and not _is_card(card):
                card = card[: max(card.rfind(" "), card.rfind("-"), 0)]
            if len(digits) >= 13:
                at = start + len(card)
                yield start, at, CARD, digits
        if not at and (phone := PHONE_TEXT.match(text, start)):
            at = phone.end()
            yield start, at, PHONE, re.sub(r"\D", "", phone[0])
        at = at or FIRST_DIGITS.match(text, start).end()


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """`start, end, kind, value` of the personal data in a text, in order and apart from each other.

    The value is what equal mentions share: digits, or a name or address in
    lower case. A name found after a title is also found where it stands alone.
    """
    found = []
    if "@" in text:
        found += [(m.start(), m.end(), MAIL, m[0].lower()) for m in MAIL_TEXT.finditer(text)]
    if DIGIT.search(text):
        found += _numbers(text)
    kinds: dict[str, str] = {}
    for m in NAME_TEXT.finditer(text) if any(title in text for title in TITLES) else ():
        first, *last = m[2].split(" ")
        kinds.setdefault(first, TITLES[m[1]] if last else PERSON)
        kinds.update((part, PERSON) for part in last if part not in kinds)
    if kinds:
        parts = re.compile(rf"(?<!\w)(?:{'|'.join(sorted(map(re.escape, kinds), key=len, reverse=True))})(?!\w)")
        found += [(m.start(), m.end(), kinds[m[0]], m[0].lower()) for m in parts.finditer(text)]
    apart, end = [], 0
    for entity in sorted(found, key=lambda e: (e[0], -e[1])):
        if entity[0] >= end:
            apart.append(entity)
            end = entity[1]
    return apart


def _draws(key: bytes, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless keyed numbers from 0 to 255."""
    block = 0
    while True:
        yield from hashlib.blake2b(f"{kind}\0{value}\0{attempt}\0{block}".encode(), key=key).digest()
        block += 1


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of an entity, in the form of its value."""
    draws = _draws(key, kind, value, attempt)
    digit = lambda: str(next(draws) % 10)
    if kind == ADDRESS:
        return ".".join(str(1 + next(draws) % 254) for _ in range(4))
    if kind == PHONE:
        return "".join(digit() for _ in value)
    if kind == CARD:
        start = value[0] + "".join(digit() for _ in value[1:-1])
        return next(start + c for c in "0123456789" if _valid_card(start + c))
    consonants, vowels, female, male = SCRIPTS[max((s for s in SCRIPTS if s <= value[0].upper()), default="A", key=ord)] if kind != MAIL else SCRIPTS["A"]
    letters = "".join((vowels if i % 2 else consonants)[next(draws) % len(vowels if i % 2 else consonants)] for i in range(max(6, min(12, len(value)))))
    if kind == MAIL:
        return f"{letters}{''.join(digit() for c in value.partition('@')[0] if c.isdigit())}@{letters[::-1]}.example"
    return letters + {FEMALE: female, MALE: male}.get(kind, "")


def _dressed(new: str, old: str, kind: str) -> str:
    """A surrogate with the separators, capitals and country code of the mention that it replaces."""
    if kind in (PHONE, CARD):
        own = re.sub(r"\D", "", old)
        digits = iter(own[: len(own) - len(new)] + new)
        return "".join(next(digits) if c.isdigit() else c for c in old)
    return new if kind in (MAIL, ADDRESS) else new[:1].upper() + new[1:]


def _known_as(kind: str, value: str) -> str:
    """What all notations of an entity share."""
    return value[-10:] if kind == PHONE else value


def _settled(mentioned: DataFrame) -> DataFrame:
    """`kind, value, settled`: each entity's kind, which for a name is the gender that most mentions tell, if any does."""
    name = F.col("kind").isin(FEMALE, MALE, PERSON)
    counts = mentioned.groupBy("kind", "value").count()
    names = counts.filter(name).groupBy("value").agg(F.max_by("kind", F.struct(F.col("kind") != PERSON, "count", "kind")).alias("settled"))
    return counts.filter(name).join(names, "value").select("kind", "value", "settled").unionByName(counts.filter(~name).select("kind", "value", F.col("kind").alias("settled")))


def _distinct(entities: DataFrame, key: bytes) -> DataFrame:
    """`kind, value, attempt` with attempts raised until no two surrogates of a kind are alike or equal an original."""

    @F.pandas_udf("string")
    def replacement(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, k, v, a) for k, v, a in zip(kinds, values, attempts)])

    current = saved(entities.withColumn("attempt", F.lit(0)), "private-entities")
    originals = current.select("kind", F.col("value").alias("new"), F.lit(True).alias("real"))
    while True:
        named = saved(current.withColumn("new", replacement("kind", "value", "attempt")), "private-surrogates")
        first = named.groupBy("kind", "new").agg(F.min_by("value", F.struct(-F.col("attempt"), "value")).alias("first"))
        checked = named.join(first, ["kind", "new"]).join(originals, ["kind", "new"], "left")
        clash = (F.col("value") != F.col("first")) | F.col("real").isNotNull()
        current = saved(checked.select("kind", "value", (F.col("attempt") + clash.cast("int")).alias("attempt"), clash.alias("clash")), "private-entities")
        if current.filter("clash").isEmpty():
            return current.select("kind", "value", "attempt")
        current = current.drop("clash")


def replace_private_data(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`<id_col>, text, n_replaced` of each document, with its whole text rewritten.

    Texts without personal data come back as they are, a null text as null.
    `key` decides the surrogates: with the same key and corpus they are the
    same again, and without it they don't lead back to the originals.
    """
    rows = pick(docs, id_col, text_col).toDF("id", "text")

    def mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, ids = part.column("text").to_pylist(), part.column("id").to_pylist()
                found = sorted({(i is None, i or 0, kind, _known_as(kind, value)) for i, t in zip(ids, texts) if t for _, _, kind, value in find_entities(t)})
                yield pa.record_batch(
                    [pa.array([None if none else i for none, i, _, _ in found], pa.int64()), pa.array([e[2] for e in found], pa.string()), pa.array([e[3] for e in found], pa.string())],
                    ["id", "kind", "value"],
                )

    mentioned = saved(rows.mapInArrow(mentions, "id long, kind string, value string"), "private-mentions")
    settled = saved(_settled(mentioned), "private-settled")
    chosen = _distinct(settled.select(F.col("settled").alias("kind"), "value").distinct(), key).withColumnRenamed("kind", "settled")
    # Few surrogates clash and few names are told with two genders, so this table is small and most documents have no entry.
    moved = saved(settled.join(chosen, ["settled", "value"]).filter("attempt > 0 or kind <> settled"), "private-moved")
    entry = F.struct("kind", "value", "settled", "attempt")
    changes = saved(mentioned.join(moved, ["kind", "value"]).groupBy(F.col("id").alias("of")).agg(F.collect_set(entry).alias("moved")), "private-changes")

    @F.pandas_udf("text string, n_replaced int")
    def rewritten(texts: pd.Series, moves: pd.Series) -> pd.DataFrame:
        out = []
        for text, own in zip(texts, moves):
            if text is None:
                out.append((None, 0))
                continue
            changed = {(m["kind"], m["value"]): (m["settled"], m["attempt"]) for m in (own if own is not None else ())}
            parts, end, found = [], 0, find_entities(text)
            for start, stop, kind, value in found:
                value = _known_as(kind, value)
                told, attempt = changed.get((kind, value), (kind, 0))
                new = surrogate(key, told, value, attempt)
                parts += [text[end:start], _dressed(new, text[start:stop], kind)]
                end = stop
            out.append(("".join(parts) + text[end:], len(found)))
        return pd.DataFrame(out, columns=["text", "n_replaced"])

    joined = rows.join(changes, F.col("id").eqNullSafe(F.col("of")), "left").select("id", rewritten("text", "moved").alias("new"))
    return joined.select(F.col("id").alias(id_col), "new.text", "new.n_replaced")


def documents_without_private_data(spark, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced. The key is fixed, so that runs can be compared."""
    return replace_private_data(load(spark, tables_dir, "documents"), b"comparable runs")

"""The corpus pipeline over small made-up documents."""

import pytest

import corpus_pipeline
from sluice.llm import language

ENGLISH = "the weather in the north of the country was cold and the people stayed at home near number {}"
GERMAN = "das Wetter im Norden des Landes war kalt und die Leute blieben zu Hause bei Nummer {}"
PORTUGUESE = "o tempo no norte do país estava frio e as pessoas ficaram em casa perto do número {}"


def rows(labels=("en", "de")):
    """Texts of two languages, one text twice, a near copy, an empty and a null text."""
    texts = [(ENGLISH if i % 2 == 0 else GERMAN).format(i) + f" word{i}" * 9 for i in range(60)]
    out = [(i, t, labels[i % 2], "ab"[i % 3 == 0]) for i, t in enumerate(texts)]
    near = " ".join(f"{w}{k}" for k in range(6) for w in ENGLISH.split())
    return out + [(60, texts[0], labels[0], "a"), (61, near, labels[0], "a"), (62, near + " more", labels[0], None), (63, "", labels[0], "a"), (64, None, None, None)]


KIND = "doc_id long, text string, lang string, source string"


def test_run_encodes_what_stays(spark, tmp_dir):
    spark.createDataFrame(rows(), KIND).write.parquet(f"{tmp_dir}/documents.parquet")
    found = corpus_pipeline.run(spark, tmp_dir).collect()
    ids = {r.doc_id for r in found}
    assert all(r.round_trip and r.n_pieces == len(r.pieces) > 0 for r in found)
    assert ids <= set(range(1, 63)) - {62} and len(ids) > 30


def test_stages_keep_columns_and_clean_documents(spark):
    docs = spark.createDataFrame(rows(), KIND)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "source"]
        left[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
    assert left["language identification"] == list(range(63))
    assert left["exact dedup"] == list(range(1, 63))
    assert left["near dedup"] == list(range(1, 62))


@pytest.mark.parametrize("labels, known", [((None, None), []), (("EN", "de-AT"), ["de", "en"]), (("pt-BR", "zh_Hans"), ["pt", "zh"]), (("English", "?"), [])])
def test_labels(spark, labels, known):
    docs = spark.createDataFrame(rows(labels), KIND)
    model = language.train_text_model(docs)
    assert model.languages == [*known, language.UNKNOWN]
    assert language.known_language(docs, model).count() == 63


def test_a_host_speaks_for_its_other_pages_only(spark):
    """A short text says little; a host with pages in one language does, and a host with this page alone does not."""
    learned = spark.createDataFrame([(i, t.format(i), c, "") for i in range(30) for t, c in ((ENGLISH, "en"), (PORTUGUESE, "pt"))], KIND)
    model = language.train_text_model(learned)
    pages = [(i, PORTUGUESE.format(i), None, "jornal.example") for i in range(40)] + [(100, "no", None, "jornal.example"), (101, "no", None, "alone.example")]
    pages += [(200 + i, ENGLISH.format(i), None, f"h{i}.example") for i in range(40)]
    found = {r.id: r for r in language.identify(spark.createDataFrame(pages, "id long, text string, declared string, host string"), model).collect()}
    assert found[100].language == "pt" and found[100].confidence > found[101].confidence
    assert all(found[i].language == "pt" for i in range(40)) and all(found[200 + i].language == "en" for i in range(40))


def test_language_of_held_out_documents(spark, tables):
    """Labels that the model has not seen are found again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").filter("lang is not null and length(text) > 100")
    model = language.train_text_model(docs.filter("doc_id % 5 <> 0"))
    held = docs.filter("doc_id % 5 = 0").selectExpr("doc_id as id", "text", "cast(null as string) as declared", "source as host")
    judged = language.identify(held, model).join(docs.selectExpr("doc_id as id", "lang"), "id").selectExpr("avg(cast(language = lang as int))").first()[0]
    assert judged > 0.95

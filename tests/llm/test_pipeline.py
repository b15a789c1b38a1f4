"""Every stage of the corpus pipeline on a small made-up corpus."""

import collections

import corpus_pipeline as C
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EN = "the house of the {0} is on the hill and the {0} was there when they came to it with a friend in the {1} of the year "
FR = "la maison du {0} est sur la colline et le {0} avec une amie dans les {1} de la ville pour elle et lui sont des "
NAMES = ["baker", "miller", "smith", "weaver", "potter", "mason", "tailor", "fisher", "hunter", "carter"]


def text(pattern, i):
    return "".join(pattern.format(NAMES[(i * 3 + k) % 10], NAMES[(i * 7 + k * k) % 10] + str(i)) for k in range(12))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text(EN, i), "en", "web", 1) for i in range(40)] + [(50 + i, text(FR, i), "fr", "books", 1) for i in range(10)]
    rows += [(70, text(EN, 3), None, "web", 1), (71, text(EN, 60) + "write to ann@mail.example now", None, None, 1), (72, "12 34", "en", "web", 1), (73, None, None, "web", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_in_order(spark, docs):
    stages = dict(C.STAGES)
    assert list(stages) == ["language", "near duplicates", "personal data", "source mix", "packing"]
    known = stages["language"](spark, docs, "")
    assert known.columns == docs.columns
    langs = {r.doc_id: r.lang for r in known.collect()}
    assert set(langs) == {r.doc_id for r in docs.collect()} - {72, 73} and langs[71] == "en" and langs[50] == "fr"
    single = stages["near duplicates"](spark, known, "")
    assert {r.doc_id for r in single.collect()} == set(langs) - {70}
    hidden = {r.doc_id: r.text for r in stages["personal data"](spark, single, "").collect()}
    assert "ann@mail.example" not in hidden[71] and hidden[71].startswith(text(EN, 60)) and hidden[5] == text(EN, 5)
    mixed = collections.Counter(r.doc_id for r in stages["source mix"](spark, single, "").collect())
    assert set(mixed) == set(hidden) and mixed[71] == 2 and mixed[5] == 1 and sum(mixed[i] for i in range(50, 60)) > 10
    packed = stages["packing"](spark, stages["source mix"](spark, single, ""), "").collect()
    assert collections.Counter(r.doc_id for r in packed if r.start == 0) == mixed
    assert max(collections.Counter((r.sequence_id, r.doc_id) for r in packed).values()) == 1


def test_whole_run_without_labels_and_without_rows(spark, docs, tmp_path):
    docs.withColumn("lang", docs.lang.substr(9, 1)).selectExpr("doc_id", "text", "nullif(lang, '') as lang", "source", "n_chars").write.parquet(f"{tmp_path}/a/documents.parquet")
    assert len({r.doc_id for r in C.run(spark, f"{tmp_path}/a").collect()}) == 51
    docs.limit(0).write.parquet(f"{tmp_path}/b/documents.parquet")
    assert C.run(spark, f"{tmp_path}/b").count() == 0

from pyspark.sql import functions as F

from landfall.llm import language_id
from tests.llm.corpora import frame, odd_rows


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    found = language_id.identify_languages(docs.filter(held_out).drop("lang"), docs.filter(~held_out))
    right = found.join(docs.select("doc_id", "lang"), "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.99
    assert 0 < right[1] <= right[2] <= 1


def test_neighbours_do_not_change_a_prediction():
    texts, langs = [b"the cat and the dog", b"der Hund und die Katze"] * 30, ["en", "de"] * 30
    model = language_id.train(texts, langs)
    alone = [language_id.averages([t], model.logits)[0].tolist() for t in texts[:2]]
    assert language_id.averages(texts[:2], model.logits).tolist() == alone


def test_odd_rows(spark):
    docs = frame(spark, odd_rows() + [(99, "123 !? 45", None, None, 0, None, None)])
    found = {r["doc_id"]: r for r in language_id.identify_languages(docs, docs).collect()}
    assert len(found) == len({r[0] for r in odd_rows()}) + 1
    for i in (0, 1, 2, 99):
        assert (found[i]["lang_pred"], found[i]["score"], found[i]["accepted"]) == ("und", 0, False)
    assert found[6]["lang_pred"] == "en"
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), docs).count() == 0

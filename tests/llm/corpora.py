"""Small corpora for the tests, with every kind of odd row. All texts are made up."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string"

SHARED = "  This LINE is long enough to count as shared text, café.\t"
PROSE = "the quick brown fox jumps over the lazy dog while seven green boats drift slowly past a quiet harbour at dawn"


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty texts, ties, repeated rows and a long text; two extra columns whose names operators use."""
    texts = [None, "", " \n\t", "one", "two words", "Émile it's here now\r\nAND there", PROSE, PROSE, PROSE.upper(), "a\n\n" + "x" * 5000]
    texts += [f"{SHARED}\nonly in {i}\n{SHARED.strip().upper() if i % 2 else SHARED}" for i in range(6)]
    texts += [" ".join(f"w{i * j % 977}" for j in range(9000)) + "\n" + PROSE for i in (3, 5)]
    rows = [(i, text, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", len(text or "")) for i, text in enumerate(texts)]
    rows += [rows[7], rows[11], (None, SHARED, None, None, None)]
    return [(*row, "extra", None) for row in rows]


def frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMA).repartition(3)

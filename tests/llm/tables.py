"""Small tables made up for the tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, schema=DOCUMENTS):
    """Documents from (doc_id, text) or (doc_id, text, source) rows."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", None if r[1] is None else len(r[1])) for r in rows]
    return spark.createDataFrame(full, schema).repartition(3)


def clashing(df):
    """``df`` with columns named like those that operators make."""
    from pyspark.sql import functions as F

    extra = ["words", "size", "group_id", "spans", "keys", "score", "row", "target", "copies", "label_", "digest", "failed"]
    return df.select("*", *(F.lit("x").alias(c) for c in extra if c not in df.columns))


def prose(seed, n_words, vocabulary=500):
    """Invented words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n_words))

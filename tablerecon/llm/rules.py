"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so a policy is a bit mask: another policy, or a
policy without one of its rules, is applied to the ledger without reading the
texts again. All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.llm.words import SPACES, words_of

WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: Rule name to the condition under which a document fails it. A rule's place
#: is its bit, so new rules go to the end.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}

#: Versions of the policy: the rules that reject a document.
POLICIES = {
    1: ("too_few_words", "repeated_passages"),
    2: ("too_few_words", "repeated_passages", "many_symbols", "repeated_lines", "odd_word_length"),
}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas read it often."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of ``WINDOW`` words that occur more than once in the text.

    Windows are compared by 64-bit hashes. Sorted by hash and place, a window
    is repeated if a neighbour has its hash; each repeated window then covers
    the words up to the next one's start, at most its own length.
    """
    places = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)))
    hashes = F.transform(places, lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW))))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.when(i + 1 < F.size(starts), F.least(F.get(starts, i + 1) - s, F.lit(WINDOW))).otherwise(F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeats(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        found = F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return _let(F.array_sort(F.transform(found, lambda x: x["place"])), covered)

    def of(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(ordered, repeats)).otherwise(F.lit(0).cast("long"))

    return F.coalesce(_let(hashes, of), F.lit(0).cast("long"))


def measurements(text: Column) -> Column:
    """All measurements of a text in one struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    kept = lambda chars: F.length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    words = _let(words_of(text), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    lines = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(
        words.alias("words"),
        lines.alias("lines"),
        kept(SPACES).cast("long").alias("word_chars"),
        (F.length(text) - kept(SYMBOLS)).cast("long").alias("n_symbols"),
    )


def rule_ledger(documents: DataFrame) -> DataFrame:
    """One row per document with its measurements and ``failed``, the bits of failed rules.

    Measurements: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those
    equal to an earlier line) and ``n_repeat_words``. Null and empty texts
    have none of anything and so fail ``too_few_words``. Repeated rows stay,
    other columns than ``doc_id`` and ``text`` are ignored.
    """
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, condition in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    measured = documents.select("doc_id", _let(measurements(F.col("text")), lambda m: m).alias("m"))
    return measured.select("doc_id", "m.words.n_words", "m.word_chars", "m.n_symbols", "m.lines.n_lines", "m.lines.n_dup_lines", "m.words.n_repeat_words").withColumn("failed", failed)


def policy_mask(version: int, without: str | None = None) -> int:
    """The bits of a policy's rules, if wanted without one of them."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[version] and rule != without)


def breaks_policy(version: int) -> Column:
    """Whether a row of the ledger fails a rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version))) != 0


def ablations(ledger: DataFrame, version: int) -> DataFrame:
    """What each rule of a policy does: documents that fail it, and documents
    that the policy would keep without it. The ledger is first counted by its
    bits, so at most a row for each combination of rules is left."""
    counted = ledger.groupBy("failed").count()
    of = lambda mask: F.col("failed").bitwiseAND(F.lit(mask))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    rows = [
        F.struct(F.lit(rule).alias("rule"), total(of(1 << bit) != 0).alias("n_failed"), total((of(1 << bit) != 0) & (of(policy_mask(version, rule)) == 0)).alias("n_saved_without"))
        for bit, rule in enumerate(RULES)
        if rule in POLICIES[version]
    ]
    return counted.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))

"""Quality rules judged per document and per host.

Rule counts of a text come from array expressions alone. The share of
documents that fail is summed for every host and shrunk towards the share of
all hosts by a beta prior fitted to them, so a host with few documents is not
judged by chance. Documents of a host whose shrunk share is above a limit are
rejected with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5


def with_rule_counts(docs: DataFrame) -> DataFrame:
    """``docs`` plus word and rule counts (long) of the whole ``text``, ``base_failed`` and ``rules_failed``.

    Words are runs of characters other than ASCII white space.

    - ``n_words``, and ``word_chars``: their characters;
    - ``n_symbols``: characters of ``#*$%&|<>``;
    - ``n_dup_lines``: lines with a word that equal an earlier line;
    - ``n_repeat_words``: words inside five-word windows that occur more than once;
    - ``base_failed``: fewer than 10 words, or over a fifth of them repeated;
    - ``rules_failed``: that, or more than one symbol for 10 words.

    A null text counts as empty and fails. Repeated rows each get their counts,
    and an empty table gives none. Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "rules_failed"]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.drop(*names).withColumns(
        {
            "_hashes": F.transform(F.array_remove(F.split(text, SPACE), ""), lambda w: F.xxhash64(w)),
            "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("bigint"),
            "n_symbols": (F.octet_length(text) - F.octet_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("bigint"),
            "_lines": lines,
        }
    )
    n = F.size("_hashes")
    window = F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)])
    )
    counted = counted.withColumns(
        {
            "n_words": n.cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "_windows": F.when(n >= WINDOW, window).otherwise(F.array().cast("array<bigint>")),
        }
    ).drop("_lines", "_hashes")
    # Equal windows are neighbours once sorted; only texts that have some are sorted.
    marked = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn("_sorted", F.when(repeats, marked)).drop("_windows")
    same = F.transform(
        "_sorted",
        lambda w, i: F.when((F.get("_sorted", i - 1)["h"] == w["h"]) | (F.get("_sorted", i + 1)["h"] == w["h"]), w["i"]),
    )
    counted = counted.withColumn("_found", F.sort_array(F.filter(same, lambda i: i.isNotNull()))).drop("_sorted")
    covered = F.aggregate(
        F.transform("_found", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_found", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0),
        lambda total, w: total + w,
    )
    counted = counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("bigint")).drop("_found")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    too_many_symbols = 10 * F.col("n_symbols") > F.col("n_words")
    return counted.withColumns({"base_failed": base_failed, "rules_failed": base_failed | too_many_symbols})


def host_verdicts(counted: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """``_host``, ``host_rate`` and ``host_kept`` for each host of ``counted``.

    ``host_rate`` is the share of failed documents, shrunk by a beta prior
    with the mean and spread of all hosts. The prior needs two numbers from
    the table of hosts, which are fetched.
    """
    hosts = counted.groupBy(F.col(host).alias("_host")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rules_failed").cast("int")).alias("failed")
    )
    share = F.col("failed") / F.col("n")
    found = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"),
        (F.sum(F.col("n") * share * share) / F.sum("n")).alias("square"),
        (F.count(F.lit(1)) / F.sum("n")).alias("noise"),
    ).first()
    mean = min(max(found["mean"] or 0.0, 1e-6), 1 - 1e-6)
    # The spread of the shares less what chance alone gives hosts of this size.
    chance = mean * (1 - mean)
    spread = (found["square"] or 0.0) - mean * mean - chance * (found["noise"] or 0.0)
    strength = min(max(chance / max(spread, 1e-9) - 1, 1.0), 1000.0)
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("_host", rate.alias("host_rate"), (rate <= limit).alias("host_kept"))


def judged(counted: DataFrame, host: str = "source", limit: float = 0.5) -> DataFrame:
    """``counted`` (see :func:`with_rule_counts`) plus ``host_rate`` and ``kept``.

    ``kept`` is false if the document or its host fails the rules. Documents
    without a host form one host. ``counted`` is read twice; pass a stored table.
    """
    verdicts = host_verdicts(counted, host, limit)
    joined = counted.drop("host_rate", "kept").join(verdicts, F.col(host).eqNullSafe(F.col("_host")), "left")
    return joined.withColumn("kept", ~F.col("rules_failed") & F.col("host_kept")).drop("_host", "host_kept")

"""Find secrets in texts: known forms by pattern, unknown ones by sliding-window entropy.

Known forms are assignments of a password or token, access keys, and long hexadecimal strings.
Beyond these, every long run of key characters is a candidate. A window slides over it while the
count of each character is updated for the one that enters and the one that leaves; the highest
Shannon entropy of any window is compared with the limit of its character class. Parts of a run
between ``/`` or ``=`` that are on the allow-list (placeholders, sample values) are left out, and
runs that touch a known form add nothing.

Everything runs as DataFrame expressions in one pass over the table, without a shuffle.
Positions count code points, ends are exclusive. A NULL text is the empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

WINDOW = 20
_RUN = "A-Za-z0-9+/_=-"
CANDIDATE = rf"(?<![{_RUN}])[{_RUN}]{{{WINDOW},}}"

#: Character classes in the order they are tried: full-match pattern, least entropy in bits.
CLASS_LIMITS = [(r"^[0-9]+$", 99.0), (r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.8), (r"^.+$", 3.9)]
ALLOWED = r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|x{6}|0{8}|1234567"
# Tried only where a part begins, so that the work stays in proportion to the length of a run.
_ALLOWED_PART = rf"(?i)(?<![^/=])(?=[^/=]*?(?:{ALLOWED.removeprefix('(?i)')}))[^/=]*+"


def _spans(text: Column, pattern: str, kind: str, order: int, accepted) -> Column:
    """Spans of the leftmost non-overlapping matches that ``accepted`` (a predicate) passes.

    The texts between the matches and the matches themselves give all positions.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    none = F.array().cast("array<struct<start:int,kind_order:int,end:int,kind:string>>")
    steps = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))

    def add(state, step):
        start = state["at"] + step["gap"]
        end = start + F.length(step["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(accepted(step["match"]), F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(F.exists(matches, accepted), found).otherwise(none)


def _n_log_n(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))


def _count(window: Column, character: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, character, F.lit("")))


def highest_window_entropy(run: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` consecutive characters of ``run``.

    The sum of n*log2(n) over character counts changes only for the character that leaves the
    window and the one that enters it.
    """

    def slide(state, entering):
        leaving = F.substring(state["seen"], 1, 1)
        leave = F.length(state["seen"]) == window
        times = _count(state["seen"], leaving)
        total = F.when(leave, state["total"] - _n_log_n(times) + _n_log_n(times - 1)).otherwise(state["total"])
        rest = F.when(leave, F.substring(state["seen"], 2, window)).otherwise(state["seen"])
        times = _count(rest, entering)
        total = total - _n_log_n(times) + _n_log_n(times + 1)
        full = F.length(rest) == window - 1
        entropy = F.log2(F.lit(float(window))) - total / window
        return F.struct(
            F.concat(rest, entering).alias("seen"),
            total.alias("total"),
            F.when(full, F.greatest(state["best"], entropy)).otherwise(state["best"]).alias("best"),
        )

    start = F.struct(F.lit("").alias("seen"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.regexp_extract_all(run, F.lit("(?s)."), F.lit(0)), start, slide, lambda s: s["best"])


def _looks_random(run: Column) -> Column:
    """Whether any stretch of ``run`` between its harmless parts has a window of high entropy."""
    return F.exists(F.split(run, _ALLOWED_PART, -1), _is_random)


def _is_random(run: Column) -> Column:
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASS_LIMITS):
        limit = F.when(run.rlike(pattern), F.lit(bits)).otherwise(limit)
    mixed = run.rlike("[0-9]") & run.rlike("[A-Za-z]")
    return F.when(mixed, highest_window_entropy(run) >= limit).otherwise(F.lit(False))


def _named(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the known spans and all spans, sorted by place.

    ``base`` and ``spans`` are arrays of ``(start, kind_order, end, kind)``; kinds are
    ``assign``, ``access``, ``hex`` and, in ``spans`` only, ``entropy``.
    """
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        _spans(text, ASSIGN, "assign", 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 1)) >= 8).alias("assign"),
        _spans(text, ACCESS, "access", 1, lambda m: F.length(m) >= 16).alias("access"),
        _spans(text, HEX, "hex", 2, lambda m: F.length(m) >= 32).alias("hex"),
        _spans(text, CANDIDATE, "entropy", 3, _looks_random).alias("entropy"),
    )
    found = found.withColumn("base", F.array_sort(F.concat("assign", "access", "hex")))
    free = F.filter(
        "entropy", lambda e: ~F.exists("base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"]))
    )
    return found.select("doc_id", "assign", "access", "hex", "base", F.array_sort(F.concat("base", free)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of each known kind, a checksum of the known spans, and all spans as text."""
    return find_secrets(docs).select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_named(F.col("base")), 256).alias("base_sha256"),
        _named(F.col("spans")).alias("spans"),
    )

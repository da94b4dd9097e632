"""Find credentials in texts with SQL functions alone.

Fixed patterns find assignments, access keys and long hexadecimal strings.
Beyond them, a window slides over every long run of key characters that holds
a digit: the Shannon entropy of the window is kept up to date from the counts
of the character that enters and the one that leaves, and a run counts as a
secret when its most random window passes the limit of its character class.
Runs on an allow list are never reported by entropy.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = "(AKIA[A-Z0-9]{16,})"
HEX_STRING = "([0-9a-f]{24,})"
CANDIDATE = r"((?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,})"
SHORTEST_VALUE = 6

# Bits per character that a window of 20 must reach, by the characters of the run.
WINDOW = 20
ENTROPY_LIMITS = {"^[0-9a-fA-F-]+$": 3.0, "^[0-9A-Z]+$": 3.5, "": 3.8}
# Long runs that are not secret: numbers, identifiers, versions, dates, paths.
# The parts of a path are numbers, or words with at most a short number behind.
PATH_PART = "(?:(?:[a-z]{0,15}(?:[A-Z][a-z]{1,14}){0,4}|[A-Z]{1,15})[0-9]{0,4}|[0-9]+)"
ALLOWED = (r"^[0-9/_+-]+$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           rf"|(?i:example)|^(?:{PATH_PART}[/_-])+{PATH_PART}$")
KINDS = ("assign", "access", "hex", "entropy")


def _spans(text: Column, pattern: str, kind: str, keep=lambda match, value: F.lit(True)) -> Column:
    """Start and end of every match that ``keep`` accepts, in code points.

    ``split`` gives the texts between matches, so their lengths and those of
    the matches add up to the positions.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"))
    state = "struct<at:int,spans:array<struct<start:int,kind:int,end:int>>>"
    number = F.lit(KINDS.index(kind))

    def step(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"))
        keeps = x["match"].isNotNull() & keep(x["match"], x["value"])
        return F.struct(end.alias("at"), F.when(keeps, F.concat(so_far["spans"], F.array(span)))
                        .otherwise(so_far["spans"]).alias("spans")).cast(state)

    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    walked = F.aggregate(found, F.struct(F.lit(0).alias("at"), none.alias("spans")).cast(state), step)["spans"]
    return F.when(F.regexp_like(text, F.lit(pattern)), walked).otherwise(none)


def window_entropy(run: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy of any ``window`` consecutive characters.

    With c occurrences of each character, the entropy of a full window is
    log2(window) - sum(c * log2(c)) / window.  The sum changes only by the
    terms of the two characters that enter and leave.
    """
    term = F.array(*(F.lit(c * log2(c) if c else 0.0) for c in range(window + 2)))
    state = "struct<counts:array<int>,total:double,least:double>"
    code = lambda at: F.ascii(F.substring(run, at, F.lit(1)))

    def move(counts: Column, total: Column, at: Column, by: int) -> tuple[Column, Column]:
        c = counts[code(at)]
        changed = F.transform(counts, lambda n, i: F.when(i == code(at), n + by).otherwise(n))
        return changed, total + term[c + by] - term[c]

    def step(so_far: Column, at: Column) -> Column:
        counts, total = move(so_far["counts"], so_far["total"], at, 1)
        entered = F.struct(counts.alias("counts"), total.alias("total"), so_far["least"].alias("least")).cast(state)
        return F.when(at > window, _leave(entered, at - window)).otherwise(entered)

    def _leave(so_far: Column, at: Column) -> Column:
        counts, total = move(so_far["counts"], so_far["total"], at, -1)
        return F.struct(counts.alias("counts"), total.alias("total"), so_far["least"].alias("least")).cast(state)

    def lowest(so_far: Column, at: Column) -> Column:
        # One array holds the state, so each step is evaluated once.
        return F.transform(F.array(step(so_far, at)), lambda s: F.struct(
            s["counts"].alias("counts"), s["total"].alias("total"),
            F.when(at >= window, F.least(s["least"], s["total"])).otherwise(s["least"]).alias("least")).cast(state))[0]

    start = F.struct(F.array_repeat(F.lit(0), 128).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float(window * log2(window))).alias("least")).cast(state)
    best = F.aggregate(F.sequence(F.lit(1), F.length(run)), start, lowest)["least"]
    return F.lit(log2(window)) - best / window


def is_random(run: Column, allowed: str = ALLOWED) -> Column:
    """Whether a run's most random window passes the limit of its characters."""
    limit = F.lit(list(ENTROPY_LIMITS.values())[-1])
    for pattern, bits in reversed(list(ENTROPY_LIMITS.items())[:-1]):
        limit = F.when(run.rlike(pattern), F.lit(bits)).otherwise(limit)
    return F.when(run.rlike(allowed), F.lit(False)).otherwise(window_entropy(run) >= limit)


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: str = ALLOWED, as_col: str = "secrets") -> DataFrame:
    """Add the secrets of every text as an array of (start, kind, end).

    Positions count code points, ends are exclusive, and ``kind`` indexes
    ``KINDS``.  Entropy spans that touch a pattern's span are left out.  The
    array is sorted and never null: null and empty texts have no secrets.
    A column named ``as_col`` is replaced; all others stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(_spans(text, ASSIGNMENT, "assign", lambda match, value: F.length(value) >= SHORTEST_VALUE),
                     _spans(text, ACCESS_KEY, "access"), _spans(text, HEX_STRING, "hex"))
    random = _spans(text, CANDIDATE, "entropy", lambda match, value: is_random(match, allowed))
    apart = F.transform(F.array(F.struct(known.alias("known"), random.alias("random"))), lambda s: F.array_sort(F.concat(
        s["known"], F.filter(s["random"], lambda r: ~F.exists(
            s["known"], lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"]))))))[0]
    return docs.withColumn(as_col, apart)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret of every text by ``mask``; overlapping ones by a single mask.

    Columns and rows stay as they are; null texts stay null.
    """
    state = "struct<text:string,upto:int>"

    def cut(so_far: Column, s: Column) -> Column:
        end = F.least(s["end"], so_far["upto"])
        joined = s["end"] >= so_far["upto"]
        rest = F.substring(so_far["text"], end + 1, F.length(so_far["text"]))
        unmasked = F.when(joined & F.startswith(rest, F.lit(mask)), F.substring(rest, F.lit(len(mask) + 1), F.length(rest))).otherwise(rest)
        return F.struct(F.concat(F.substring(so_far["text"], F.lit(1), s["start"]), F.lit(mask), unmasked).alias("text"),
                        s["start"].alias("upto")).cast(state)

    found = find_secrets(docs, text_col, as_col="_secrets")
    start = F.struct(F.col(text_col).alias("text"), F.lit(2**31 - 1).alias("upto")).cast(state)
    masked = F.when(F.size("_secrets") > 0, F.aggregate(F.reverse("_secrets"), start, cut)["text"]).otherwise(F.col(text_col))
    return found.withColumn(text_col, masked).drop("_secrets")

"""Secret scans with DataFrame functions only.

Known forms (assignments of passwords or keys, access keys, long hexadecimal strings) are found
by pattern. Other tokens are secrets if they pass a battery of randomness tests for their encoding:
chi-squared for a uniform alphabet, runs, and serial correlation. The last is held against how
characters follow each other in the corpus's ordinary tokens; it tells how likely a token is as
ordinary text, and a false-discovery rate over the whole corpus decides.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared_files import kept, new_folder

KINDS = ("assign", "access", "hex", "random")
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIN_ASSIGNED = 8
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
TOKEN = "[A-Za-z0-9+/_-]{20,}"
FALSE_DISCOVERIES = 0.01

#: Alphabets by encoding, the narrowest first, in code-point order.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "base32": "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower_digits": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
}
#: Percent of letters a to z in English text, with which the search for ordinary tokens begins.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.8, 4.0, 2.4,
           6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.15, 2.0, 0.1)
#: How often a character is followed by one of its own kind (letters of one case, digits), before any count.
SAME_KIND = 0.9
#: Weight of that first guess against the counted pairs: as so many pairs, and as a share at least.
GUESS_PAIRS, GUESS_SHARE = 50, 0.05
#: Tokens count as ordinary at first if random characters explain them by fewer bits than this better.
CLEAR_BITS = 10
#: By how many standard deviations a test may miss what random characters give: they do so once in 1,000 tokens or less.
REJECTED = 4
FIRST_CODE, CODES = ord("+"), ord("z") - ord("+") + 1

_found = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Start, end and value of every match, in characters: what lies between matches gives their places."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        found = F.array(F.struct(start.alias("start"), end.alias("end"), part["hit"].alias("value")))
        more = F.when(part["hit"].isNull(), done["found"]).otherwise(F.concat(done["found"], found))
        return F.struct(F.coalesce(end, start).alias("at"), more.alias("found"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(_found).alias("found"))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(parts, first, step, lambda done: done["found"])
                  ).otherwise(F.array().cast(_found))


def follow_bits(pairs: dict[str, int]) -> list[float]:
    """Bits that each character costs after each other one in ordinary tokens, given counts of pairs."""
    kinds = {"abcdefghijklmnopqrstuvwxyz": LETTERS, "ABCDEFGHIJKLMNOPQRSTUVWXYZ": LETTERS, "0123456789": (10,) * 10, "+-/_": (25,) * 4}
    kind = {c: k for k in kinds for c in k}
    share = {c: x / sum(kinds[k]) for k in kinds for c, x in zip(k, kinds[k])}
    bits = [0.0] * CODES ** 2
    for a in kind:
        stay = 1 / len(kinds) if kind[a] == "+-/_" else SAME_KIND
        total = sum(pairs.get(a + b, 0) for b in kind)
        for b in kind:
            guess = share[b] * (stay if kind[a] == kind[b] else (1 - stay) / (len(kinds) - 1))
            seen = (pairs.get(a + b, 0) + GUESS_PAIRS * guess) / (total + GUESS_PAIRS)
            bits[(ord(a) - FIRST_CODE) * CODES + ord(b) - FIRST_CODE] = -log2((1 - GUESS_SHARE) * seen + GUESS_SHARE * guess)
    return bits


def random_bits(token: Column, follow: list[float]) -> Column:
    """By how many bits random characters explain a token better than ordinary text does; 0 for ordered tokens.

    Three tests take the narrowest alphabet that fits as the token's encoding:
    - chi-squared: characters repeated too often for a uniform alphabet make a token ordered;
    - runs: so do too few or too many changes between the alphabet's lower and upper half;
    - serial correlation: how well each character is foretold by the one before it, with ``follow``
      from ordinary tokens, against no correlation at all. Of ordinary tokens, a share of
      2 ** -bits at most reaches so many bits.
    """
    table = F.split(F.lit(" ".join(f"{x:.2f}" for x in follow)), " ").cast("array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST_CODE)
    encoding = F.lit(None)
    for alphabet in reversed(ALPHABETS.values()):
        letters = alphabet.replace("-", "\\-")
        own = F.struct(F.lit(len(alphabet)).alias("size"), F.lit(ord(alphabet[len(alphabet) // 2]) - FIRST_CODE).alias("half"))
        encoding = F.when(token.rlike(f"^[{letters}]+$"), own).otherwise(encoding)

    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    def tested(x: Column) -> Column:
        codes, size = x["codes"], x["encoding"]["size"]
        n = F.size(codes).cast("double")
        after = lambda value: total(F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), value))

        squares = total(F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(F.filter(codes, lambda d: d == c)), F.lit(2))))
        uneven = (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

        upper = lambda c: c >= x["encoding"]["half"]
        high = F.size(F.filter(codes, upper))
        product = 2 * high * (n - high)
        changes = after(lambda a, b: (upper(a) != upper(b)).cast("double"))
        apart = F.abs(changes - product / n)
        spread = F.sqrt(product * (product - n) / (n * n * (n - 1)))

        serial = after(lambda a, b: F.get(table, a * CODES + b)) - (n - 1) * F.log2(size.cast("double"))
        return F.when((uneven <= REJECTED) & (product > n) & (apart <= REJECTED * spread), serial).otherwise(0.0)

    return F.get(F.transform(F.array(F.struct(codes.alias("codes"), encoding.alias("encoding"))), tested), F.lit(0))


def ordinary_pairs(tokens: DataFrame) -> dict[str, int]:
    """How often each two characters follow each other in the different ordinary tokens of ``tokens`` (value)."""
    ordinary = tokens.distinct().where(random_bits(F.col("value"), follow_bits({})) < CLEAR_BITS)
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda k: F.substr("value", k, F.lit(2)))
    return {r.pair: r["count"] for r in ordinary.select(F.explode(pairs).alias("pair")).groupBy("pair").count().collect()}


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda x: F.struct(x["start"], F.lit(KINDS.index(kind)).alias("kind"), x["end"]))


def scan_secrets(documents: DataFrame, folder: str, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """``documents`` without text, with ``base`` and ``spans``: arrays of (start, kind number, end).

    ``base`` holds the known forms; ``spans`` adds tokens that are too random for ordinary text.
    Positions count characters, the end excluded. A null text is empty. Of the added tokens, a
    share of ``false_discoveries`` at most is expected to be ordinary: p-values, weighted by the
    token's length against the mean length, are counted over the whole corpus in steps of an
    eighth of a power of two, and the largest step that keeps the share is the limit. Texts are
    read once; what was found, tokens included, is written to ``folder``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(matches(text, ASSIGN), lambda x: F.length(F.regexp_extract(x["value"], ASSIGN, 2)) >= MIN_ASSIGNED)
    own = [c for c in documents.columns if c not in ("text", "base", "tokens", "spans")]
    known = F.concat(_spans(assigned, "assign"), _spans(matches(text, ACCESS), "access"), _spans(matches(text, HEX), "hex"))
    based = documents.select(*own, "text", F.array_sort(known).alias("base"))
    other = F.filter(matches(text, TOKEN), lambda t: ~F.exists(
        F.col("base"), lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    tokens = F.transform(other, lambda t: F.struct(t["start"], t["end"], t["value"]))
    read = kept(based.select(*own, "base", tokens.alias("tokens")), f"{folder}/read")
    follow = follow_bits(ordinary_pairs(read.select(F.explode("tokens.value").alias("value"))))
    judged = F.transform("tokens", lambda t: F.struct(
        t["start"], t["end"], F.pow(F.lit(2.0), -F.greatest(random_bits(t["value"], follow), F.lit(0.0))).alias("p")))
    found = kept(read.withColumn("tokens", judged), f"{folder}/found")

    each = found.select(F.explode("tokens").alias("t")).select((F.col("t.end") - F.col("t.start")).alias("n"), "t.p")
    lengths = each.agg(F.avg("n").alias("mean"), F.count("*").alias("m"))
    step = F.floor(-8 * F.log2(F.greatest(F.col("p") * F.col("mean") / F.col("n"), F.lit(1e-300))))
    steps = each.crossJoin(F.broadcast(lengths)).groupBy(step.alias("step"), "m").count()
    reached = steps.alias("a").join(F.broadcast(steps.alias("b")), F.col("b.step") >= F.col("a.step")).groupBy(
        "a.step", "a.m").agg(F.sum("b.count").alias("kept"))
    limit = reached.where(F.pow(F.lit(2.0), -F.col("step") / 8) * F.col("m") <= false_discoveries * F.col("kept")).agg(
        F.min("step").alias("limit"))
    # one column, named like one that other columns may not clash with anyway
    limits = F.broadcast(lengths.crossJoin(limit).select(F.struct("mean", "limit").alias("text")))
    weighted = lambda t: t["p"] * F.col("text.mean") / (t["end"] - t["start"])
    random = F.filter("tokens", lambda t: F.coalesce(weighted(t) <= F.pow(F.lit(2.0), -F.col("text.limit") / 8), F.lit(False)))
    return found.crossJoin(limits).select(*own, "base", F.array_sort(F.concat("base", _spans(random, "random"))).alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the known secret forms of every document, and the places of all secrets."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = scan_secrets(documents, new_folder(spark, "secrets"))
    names = F.array(*map(F.lit, KINDS))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))

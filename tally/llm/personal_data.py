"""Spans of personal data: fixed patterns, and secrets found by weak supervision.

Addresses, card and phone numbers follow patterns.  Passwords and keys have no
fixed form, so several weak labelers vote on every code-like word: its shape (a
regular expression), its name (a gazetteer) and the text around it (context).
Expectation-maximisation estimates from the votes alone how far each labeler can
be trusted.  The resulting labels train a final classifier over properties of
the span itself.  Everything that touches texts is a DataFrame expression; only
the table of vote and property counts, of bounded size, is fitted outside.
"""

from __future__ import annotations

from collections import defaultdict
from math import log, prod

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tally.sources.tables import table_path

# The patterns start where a run of their first characters starts or the last
# match ended; any other start would fail too, and trying it takes quadratic time.
EMAIL = r"(?=[A-Za-z0-9._%+-])(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
CODE = r"(?<![A-Za-z0-9_=+/:-])(?=[A-Za-z_=+/:-]*+[0-9])[A-Za-z0-9_=+/:-]{12,}+"

KINDS = ("email", "ip", "card", "phone", "secret")

# Names that announce a secret.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "key", "credential", "login")


def spans(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` as ``kind, start, end, value``, in code points.

    The text between the matches gives their places.
    """
    matches, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(matches.alias("value"), between.alias("gap"))
    empty = F.array().cast("array<struct<kind: int, start: int, end: int, value: string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        found = F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        grown = F.when(pair["value"].isNull(), state["found"]).otherwise(F.array_append(state["found"], found))
        return F.struct(F.coalesce(end, state["at"]).alias("at"), grown.alias("found"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("found")), add, lambda s: s["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def pattern_spans(text: Column) -> Column:
    """E-mail and IP addresses, card numbers that pass the Luhn check, and phone numbers."""
    none = F.array().cast("array<struct<kind: int, start: int, end: int, value: string>>")
    has_digit = text.rlike("[0-9]")
    where = lambda test, found: F.when(test, found).otherwise(none)
    small = r"^0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){3}$"
    return F.concat(
        where(F.contains(text, F.lit("@")), spans(text, EMAIL, "email")),
        where(has_digit & F.contains(text, F.lit(".")), F.filter(spans(text, IP, "ip"), lambda s: s["value"].rlike(small))),
        where(
            has_digit,
            F.filter(
                spans(text, CARD, "card"),
                lambda s: F.length(_digits(s["value"])).between(14, 19) & F.call_function("luhn_check", _digits(s["value"])),
            ),
        ),
        where(F.contains(text, F.lit("+")), F.filter(spans(text, PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(10, 15))),
    )


def _code_spans(text: Column, taken: Column) -> Column:
    """Code-like words that no pattern span touches, with the character before and the word before."""
    found = F.when(text.rlike("[0-9]"), spans(text, CODE, "secret"))
    free = F.filter(found, lambda s: ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    near = lambda s: F.lower(F.substring(text, F.greatest(s["start"] - 15, F.lit(1)), F.least(s["start"], F.lit(16))))
    return F.transform(free, lambda s: F.struct(*[s[f].alias(f) for f in ("kind", "start", "end", "value")], near(s).alias("before")))


def votes(span: Column) -> list[Column]:
    """The labelers' votes on a span: 1 for a secret, 0 against, null for no opinion."""
    value, names = span["value"], "|".join(SECRET_NAMES)
    body = F.regexp_extract(value, r"([^=:]*)$", 1)
    mixed = body.rlike("[A-Za-z]") & body.rlike("[0-9].*[0-9]")
    return [
        F.when(mixed & body.rlike("^([0-9a-f]{12,}|[A-Z0-9]{16,}|[A-Za-z0-9+/_-]{20,})$"), 1).when(~mixed, 0),
        F.when(F.lower(value).rlike(f"^({names})[=:]") | span["before"].rlike(f"({names})[^a-z]*$"), 1),
        F.when(value.rlike("^[0-9/:+-]+$"), 0).when(span["before"].rlike(r"(https?|www|version|page|no)\W*$"), 0).when(value.rlike("[=:]"), 1),
    ]


def properties(span: Column) -> list[Column]:
    """What the final classifier sees of a span, each a small whole number."""
    value = span["value"]
    share = F.length(_digits(value)) / F.length(value)
    return [
        F.least(F.floor(F.length(value) / 6), F.lit(8)).cast("int"),
        F.floor(share * 4).cast("int"),
        value.rlike("[a-z]").cast("int") + 2 * value.rlike("[A-Z]").cast("int"),
        value.rlike("[=:]").cast("int"),
    ]


def estimate_labels(counts: dict[tuple, float], rounds: int = 50) -> dict[tuple, float]:
    """The probability of a secret for every combination of votes.

    Expectation-maximisation for labelers that err independently: each is
    described by how often it votes 1, 0 or not at all on secrets and on others.
    """
    believed = {v: (1 + sum(x == 1 for x in v)) / (2 + sum(x is not None for x in v)) for v in counts}
    for _ in range(rounds):
        weight = {c: sum(n * (believed[v] if c else 1 - believed[v]) for v, n in counts.items()) for c in (0, 1)}
        rate = defaultdict(float)
        for v, n in counts.items():
            for i, x in enumerate(v):
                rate[1, i, x] += n * believed[v]
                rate[0, i, x] += n * (1 - believed[v])
        share = lambda c, v: (weight[c] + 1) * prod((rate[c, i, x] + 1) / (weight[c] + 3) for i, x in enumerate(v))
        believed = {v: share(1, v) / (share(1, v) + share(0, v)) for v in counts}
    return believed


def fit_classifier(rows: list[Row], n_votes: int) -> tuple[float, list[dict[int, float]]]:
    """Log odds of a secret: a constant, and a summand for each value of each property."""
    by_votes = defaultdict(float)
    for r in rows:
        by_votes[tuple(r[:n_votes])] += r[-1]
    label = estimate_labels(by_votes)
    total, seen = [1.0, 1.0], [defaultdict(lambda: [1.0, 1.0]) for _ in rows[0][n_votes:-1]] if rows else []
    for r in rows:
        p = label[tuple(r[:n_votes])]
        for c, n in ((0, r[-1] * (1 - p)), (1, r[-1] * p)):
            total[c] += n
            for table, x in zip(seen, r[n_votes:-1]):
                table[x][c] += n
    odds = lambda pair: log(pair[1] / total[1]) - log(pair[0] / total[0])
    return log(total[1] / total[0]), [{x: odds(pair) for x, pair in table.items()} for table in seen]


def find_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with ``base`` and ``secrets``: arrays of ``kind, start, end, value``.

    ``kind`` is a place in ``KINDS``; places count code points from 0, the end
    exclusive.  Null texts count as empty and have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    based = documents.withColumn("base", pattern_spans(text)).withColumn("secrets", _code_spans(text, F.col("base")))
    span = based.select(F.explode("secrets").alias("s"))
    named = [v.alias(f"v{i}") for i, v in enumerate(votes(F.col("s")))] + [p.alias(f"p{i}") for i, p in enumerate(properties(F.col("s")))]
    voted = span.select(*named)
    # At most 27 vote combinations times 720 property combinations.
    rows = voted.groupBy(*voted.columns).count().orderBy(*voted.columns).collect()
    constant, tables = fit_classifier(rows, len(votes(F.col("s"))))

    def is_secret(s: Column) -> Column:
        score = F.lit(constant)
        for value, table in zip(properties(s), tables):
            weights = F.create_map(*[F.lit(x) for pair in table.items() for x in pair])
            score = score + F.coalesce(F.element_at(weights, value), F.lit(0.0))
        return score > 0

    return based.withColumn("secrets", F.filter("secrets", is_secret))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of personal data in every document.

    ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``: spans are
    written ``kind:start:end``, by start and kind, joined by commas;
    ``base_sha256`` is the digest of those that follow fixed patterns.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(documents)
    names = F.array(*[F.lit(k) for k in KINDS])

    def written(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"])))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    plain = lambda c: F.transform(c, lambda s: F.struct(*[s[f].alias(f) for f in ("kind", "start", "end")]))
    found = found.select("doc_id", plain("base").alias("base"), plain("secrets").alias("secrets"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{KINDS[i]}")
    return found.select(
        "doc_id", *[count(i) for i in range(4)], F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        written(F.concat("base", F.coalesce("secrets", F.array().cast("array<struct<kind: int, start: int, end: int>>")))).alias("spans"),
    )

"""Find credentials in texts, and link parts that are only telling together.

Three strong patterns are reported wherever they match. Weaker signs (a user name, a
short password, a random-looking token, an address) are common in harmless text;
they are reported only when a complementary part lies close by: a secret next to an
identifier or an address, an address next to both. Everything runs as built-in
column expressions inside each row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adshelf.llm.common import whole_text

VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i:(password|passwd|secret|token|api_?key)){ASSIGNED}({VALUE}+)"
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"

# Parts of a credential; at one place the first that matches counts.
PARTS = {
    "endpoint": r"""https?://[^\s"'<>]+""",
    "assign": ASSIGN,
    "identifier": rf"(?i:user(?:name)?|login|account|client_?id|key_?id){ASSIGNED}[A-Za-z0-9_.@+-]{{3,}}",
    "access": ACCESS,
    "hex": HEX,
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])"
    r"[A-Za-z0-9+/_-]{24,}",
}
SHORTEST_PART = 8
# Order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
CHUNK = 256


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def _matches(rows: DataFrame, name: str, pattern: str, keep: Column | None = None) -> DataFrame:
    """Add ``name``: every match of ``pattern`` in ``text`` with its code-point span.

    The regular-expression functions return matches without positions. The texts
    between the matches have known lengths too, and running totals of both give the
    positions; totals are kept per chunk, so a text with very many matches stays cheap.
    """
    found, ends, before = f"{name}_found", f"{name}_steps", f"{name}_before"
    rows = rows.withColumn(found, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    gaps = F.split("text", pattern, -1)
    steps = F.when(F.size(found) > 0, F.zip_with(found, gaps, lambda m, g: F.length(m) + F.length(g)))
    rows = rows.withColumn(ends, F.filter(steps, lambda x: x.isNotNull()))
    chunks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(ends) - 1) / CHUNK).cast("int")),
        lambda c: _sum(F.slice(ends, c * CHUNK + 1, F.lit(CHUNK))),
    )
    rows = rows.withColumn(before, chunks)
    rows = rows.withColumn(before, F.transform(before, lambda _, c: _sum(F.slice(before, F.lit(1), c))))

    def span(match: Column, i: Column) -> Column:
        chunk = F.floor(i / CHUNK).cast("int")
        end = F.get(before, chunk) + _sum(F.slice(ends, chunk * CHUNK + 1, i - chunk * CHUNK + 1))
        return F.struct((end - F.length(match)).alias("start"), end.alias("end"), match.alias("match"))

    spans = F.when(F.size(found) > 0, F.transform(found, span)).otherwise(F.array())
    return rows.withColumn(name, spans).drop(found, ends, before)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then in the order of KINDS."""
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _of_kind(spans: str, kind: str) -> Column:
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), s["end"].alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def _starts_before(parts: str, spans: str) -> Column:
    """How many of ``spans`` start before each part's start and end, in turn."""
    bounds = F.flatten(F.transform(parts, lambda p: F.array(p["start"], p["end"])))
    marks = F.transform(bounds, lambda at: F.struct(at.alias("at"), F.lit(0).alias("span")))
    starts = F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.lit(1).alias("span")))
    placed = F.transform(
        F.sort_array(F.concat(marks, starts)), lambda x, i: F.struct(x["span"].alias("span"), i.alias("i"))
    )
    counts = F.transform(F.filter(placed, lambda x: x["span"] == 0), lambda x, k: x["i"] - k)
    return F.when((F.size(spans) > 0) & (F.size(parts) > 0), counts)


def scan_secrets(docs: DataFrame, text: str = "text", reach: int = 200) -> DataFrame:
    """Add the secrets found in each whole text.

    ``n_assign``, ``n_access`` and ``n_hex`` count the strong matches, ``base_spans``
    lists them, and ``spans`` also lists linked weak parts; an existing column with
    one of these names is replaced. A part's scope reaches ``reach`` characters to
    either side. Parts never overlap and have at least SHORTEST_PART characters, so
    only a fixed number of neighbours in text order can lie in a scope, and comparing
    with those is the complete interval join. A strong match that a part hides, such as
    a token in a URL, counts for linking too, but only a URL is linked by what stands
    in itself. NULL and empty texts have no secrets;
    rows are scanned one by one, so repeated rows and NULL keys change nothing.
    """
    added = ["n_assign", "n_access", "n_hex", "base_spans", "spans"]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*kept).alias("doc"), whole_text(text).alias("text"))
    rows = _matches(rows, "assign", ASSIGN)
    rows = _matches(rows, "access", ACCESS)
    rows = _matches(rows, "hex", HEX)
    rows = _matches(rows, "parts", "|".join(PARTS.values()))
    long_value = rf"{VALUE}{{8,}}$"
    rows = rows.withColumn("assign", F.filter("assign", lambda s: _value(s["match"]).rlike(long_value)))

    def role(match: Column) -> Column:
        """What a part stands for: i(dentifier), s(ecret) or e(ndpoint)."""
        return (
            F.when(match.rlike(f"^(?:{PARTS['endpoint']})$"), "endpoint")
            .when(match.rlike(f"^(?:{ASSIGN})$"), F.when(_value(match).rlike(long_value), "assign").otherwise("secret"))
            .when(match.rlike(f"^(?:{PARTS['identifier']})$"), "identifier")
            .when(match.rlike(f"^(?:{ACCESS})$"), "access")
            .when(match.rlike(f"^(?:{HEX})$"), "hex")
            .otherwise("secret")
        )

    rows = rows.withColumn(
        "parts",
        F.transform(
            "parts", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), role(s["match"]).alias("kind"))
        ),
    )
    for kind in ("assign", "access", "hex"):
        rows = rows.withColumn(f"{kind}_before", _starts_before("parts", kind))
    near = reach // SHORTEST_PART + 1

    def linked(part: Column, i: Column) -> Column:
        around = F.slice("parts", F.greatest(i - near, F.lit(0)) + 1, F.lit(2 * near + 1))

        def close(*kinds: str) -> Column:
            return F.exists(
                around,
                lambda p: p["kind"].isin(*kinds)
                & (p["start"] <= part["end"] + reach)
                & (p["end"] >= part["start"] - reach),
            )

        def strong(kind: str) -> Column:
            """Matches of one kind don't overlap, so the next on either side are the closest."""
            first, last = F.get(f"{kind}_before", 2 * i), F.get(f"{kind}_before", 2 * i + 1)
            return F.coalesce(
                (F.get(kind, first - 1)["end"] >= part["start"] - reach)
                | (F.get(kind, last)["start"] <= part["end"] + reach)
                | ((part["kind"] == "endpoint") & (last > first)),
                F.lit(False),
            )

        identifier = close("identifier", "access") | strong("access")
        secret = close("assign", "hex", "secret") | strong("assign") | strong("hex")
        return (
            F.when(part["kind"] == "identifier", secret)
            .when(part["kind"] == "secret", identifier | close("endpoint"))
            .when(part["kind"] == "endpoint", identifier & secret)
            .otherwise(F.lit(False))
        )

    weak = F.transform(
        F.filter("parts", linked),
        lambda p: F.struct(
            p["start"].alias("start"),
            F.array_position(F.array(*map(F.lit, KINDS)), p["kind"]).cast("int").alias("order"),
            p["end"].alias("end"),
            p["kind"].alias("kind"),
        ),
    )
    rows = rows.withColumn("base", F.concat(*[_of_kind(k, k) for k in ("assign", "access", "hex")]))
    rows = rows.withColumn("weak", F.when(F.size("parts") > 0, weak).otherwise(F.array()))
    return rows.select(
        *[F.col("doc")[c].alias(c) for c in kept],
        *[F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")],
        _listed(F.col("base")).alias("base_spans"),
        _listed(F.concat("base", "weak")).alias("spans"),
    )


def _value(match: Column) -> Column:
    """The value part of an assignment."""
    return F.regexp_extract(match, ASSIGN, 2)

"""Finding and masking credentials in texts.

Some secrets show themselves: a value assigned to a password-like name, a
cloud access identifier, a long run of hexadecimal digits.  Others only look
suspicious.  A credential usually has several parts that stand together --
who signs in, with what secret, and where -- so a weak candidate is reported
only when complementary parts lie within the same scope: the parts of a text
are interval-joined in one sweep over their positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.batches import boxed

#: Parts that are reported wherever they stand, in the order of equal starts.
#: Group 2 of the assignment and the whole of the others is the secret.
STRONG = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
SHORTEST_VALUE = 6

#: Parts that need complementary parts near them.
WEAK = {
    "login": r"""(?i:\b(?:user|username|login|account|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "key": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/]*[0-9])(?=[0-9a-z+/]*[A-Z])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/_=-])",
    "endpoint": r"""(?i:https?|jdbc:[a-z]+|postgres|mysql|mongodb|redis|s3|amqp)://[^\s"'<>]+""",
}
KINDS = [*STRONG, *WEAK]
IDENTIFIERS, SECRETS = ("access", "login"), ("assign", "hex", "key")
SPAN = "struct<start:int,rank:int,end:int,kind:string,first_byte:int,end_byte:int>"
FAR = 1_000_000_000


def _sql(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _running(values: str, **merge: str) -> str:
    """SQL for the running results over an array column of structs, each element included.

    ``merge`` names for every field the function that joins what came before with
    the element.  Each step doubles how far back an element has looked, so an array
    of any length takes its length times a few steps.
    """
    fields = ", ".join(f"{how.format(f'acc[i - shiftleft(1, k)].{f}', f'x.{f}')} as {f}" for f, how in merge.items())
    return f"""aggregate(sequence(0, greatest(cast(ceil(log2(size({values}))) as int), 0)), {values},
                         (acc, k) -> transform(acc, (x, i) -> if(i < shiftleft(1, k), x, struct({fields}))))"""


def _with_spans(work: DataFrame, kind: str, pattern: str) -> DataFrame:
    """``work`` with ``<kind>_spans``, where a pattern matches: leftmost, without overlaps, in characters and in bytes.

    The text between the matches gives the positions of the matches.
    """
    found, rest, size, ends = (f"{kind}_{x}" for x in ("found", "rest", "sizes", "ends"))
    keep = f"length(regexp_extract(m.{found}, {_sql(pattern)}, 2)) >= {SHORTEST_VALUE}" if kind == "assign" else "true"
    return (work.withColumn(size, F.expr(f"""transform(arrays_zip(slice({rest}, 1, size({found})), {found}),
                m -> struct(length(m.`0`) + length(m.{found}) as chars, octet_length(m.`0`) + octet_length(m.{found}) as bytes))"""))
            .withColumn(ends, F.expr(_running(size, chars="{} + {}", bytes="{} + {}")))
            .withColumn(f"{kind}_spans", F.expr(f"""transform(filter(arrays_zip({found}, {ends}), m -> {keep}), m -> struct(
                m.{ends}.chars - length(m.{found}) as start, {KINDS.index(kind)} as rank, m.{ends}.chars as end, '{kind}' as kind,
                m.{ends}.bytes - octet_length(m.{found}) as first_byte, m.{ends}.bytes as end_byte))""")))


def _with_linked(work: DataFrame, scope: int) -> DataFrame:
    """``work`` with ``spans``: the parts of ``parts`` that stand for themselves, and weak ones with their complements in scope.

    Running values note for each part where the last identifier and the last
    secret before it ended and, from behind, where the next ones begin.
    """
    ids, secrets, strong = (", ".join(f"'{k}'" for k in own) for own in (IDENTIFIERS, SECRETS, STRONG))
    work = work.withColumn("reach", F.expr(f"""transform(parts, p -> struct(if(p.kind in ({ids}), p.end, {-FAR}) as id,
        if(p.kind in ({secrets}), p.end, {-FAR}) as secret, if(p.kind in ({strong}), p.end, 0) as covered))"""))
    work = work.withColumn("upto", F.expr(_running("reach", id="greatest({}, {})", secret="greatest({}, {})", covered="greatest({}, {})")))
    work = work.withColumn("before", F.expr(f"concat(array(struct({-FAR} as id, {-FAR} as secret, 0 as covered)), upto)"))
    work = work.withColumn("behind", F.expr(f"""reverse(filter(arrays_zip(parts, before),
        p -> p.parts is not null and (p.parts.kind in ({strong}) or p.parts.start >= p.before.covered)))"""))
    work = work.withColumn("ahead", F.expr(f"""transform(behind, p -> struct(if(p.parts.kind in ({ids}), p.parts.start, {FAR}) as id,
        if(p.parts.kind in ({secrets}), p.parts.start, {FAR}) as secret))"""))
    work = work.withColumn("from_behind", F.expr(_running("ahead", id="least({}, {})", secret="least({}, {})")))
    work = work.withColumn("after", F.expr(f"concat(array(struct({FAR} as id, {FAR} as secret)), from_behind)"))
    near = "(p.behind.parts.start - p.behind.before.{0} <= {1} or p.after.{0} - p.behind.parts.end <= {1})"
    return work.withColumn("spans", F.expr(f"""sort_array(transform(filter(arrays_zip(behind, after), p -> p.behind is not null and (
        p.behind.parts.kind in ({strong}) or ((p.behind.parts.kind = 'login' or {near.format('id', scope)})
                                              and (p.behind.parts.kind = 'key' or {near.format('secret', scope)})))), p -> p.behind.parts))"""))


def find_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """``docs`` with the columns ``base_spans`` and ``spans``.

    Both are arrays of ``start, rank, end, kind, first_byte, end_byte`` in rising
    order, counted in characters and in UTF-8 bytes with the end exclusive: the parts that show themselves, and
    these with the linked weak ones.  ``scope`` is the greatest number of
    characters between linked parts.  The whole text is searched; a null or
    empty text has no spans.  All other columns and repeated rows stay; of
    columns named like those that this adds, the new ones stay.
    """
    rows, unboxed = boxed(docs, ("base_spans", "spans"))
    work = rows.withColumnRenamed("text", "given").withColumn("text", F.coalesce("given", F.lit("")))
    patterns = {**STRONG, **WEAK}
    work = work.withColumns({f"{k}_found": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in patterns.items()})
    work = work.withColumns({f"{k}_rest": F.when(F.size(f"{k}_found") > 0, F.split("text", p, -1)).otherwise(F.array().cast("array<string>"))
                             for k, p in patterns.items()})
    for kind, pattern in patterns.items():
        work = _with_spans(work, kind, pattern)
    work = work.withColumn("base_spans", F.sort_array(F.concat(*[f"{k}_spans" for k in STRONG])))
    work = work.withColumn("parts", F.sort_array(F.concat("base_spans", *[f"{k}_spans" for k in WEAK])))
    return unboxed(_with_linked(work, scope).withColumn("text", F.col("given")), "base_spans", "spans")


def mask_secrets(docs: DataFrame, scope: int = 300) -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by its kind, as ``[access]``.

    Overlapping spans become one mask, named for the first.  Texts without
    spans, null ones included, and all other columns stay as they are.
    """
    rows, unboxed = boxed(docs)
    found = find_secrets(rows, scope).withColumn("data", F.encode("text", "utf-8"))
    found = found.withColumn("ends", F.expr("transform(spans, s -> struct(s.end_byte as at))"))
    found = found.withColumn("upto", F.expr(_running("ends", at="greatest({}, {})")))
    found = found.withColumn("done", F.expr("concat(array(struct(0 as at)), upto)"))
    found = found.withColumn("masks", F.expr("filter(arrays_zip(spans, done), m -> m.spans is null or m.spans.first_byte >= m.done.at)"))
    # What stands before each mask, and the mask; behind the last one there is only text.
    masked = F.expr("""transform(array(data), d -> array_join(transform(masks, m -> concat(
        decode(substring(d, m.done.at + 1, coalesce(m.spans.first_byte, octet_length(d)) - m.done.at), 'utf-8'),
        if(m.spans is null, '', concat('[', m.spans.kind, ']')))), ''))[0]""")
    return unboxed(found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))))

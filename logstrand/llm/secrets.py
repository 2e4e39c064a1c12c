"""Find secrets in texts by rules, looking only where a trigram index allows a match.

Every rule is a regular expression. Its literal parts give a Boolean query over trigrams:
each alternative needs all of its own. An inverted index from trigram to documents answers
the queries, and only documents that satisfy a rule's query are searched with its
expression. A rule without mandatory trigrams searches every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as regex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logstrand.llm.columns import bind

GAP = "\0"
MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        "((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", "[0-9a-f]{16,}"),
)
#: What may stand between the lines of a key: white space, escaped line ends, quotes and comment marks.
BETWEEN = "(?:[\\x09-\\x0D\\x20\"'`+/#>*|,;]|\\\\[nrt]?)*+"
#: A private key up to its END line. Without one it ends with its base64 text, whose last line may be short.
PRIVATE_KEY = (
    "-----BEGIN [A-Z ]*PRIVATE KEY-----"
    "(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
    f"|(?:{BETWEEN}(?:Proc-Type|DEK-Info):[^\\r\\n\\\\]*+)*+"
    f"(?:(?:{BETWEEN}[A-Za-z0-9+/=]{{16,}}+)++(?:{BETWEEN}[A-Za-z0-9+/=]++)?+)?+)"
)
MORE_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", "eyJ[A-Za-z0-9_-]{10,}\\.eyJ[A-Za-z0-9_-]{10,}\\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", PRIVATE_KEY),
)


def _literals(parsed) -> list[str]:
    """The texts that a parsed expression can match, with a gap wherever it leaves the text open."""
    found = [""]
    for op, arg in parsed:
        if op is kinds.LITERAL:
            more = [chr(arg)]
        elif op is kinds.SUBPATTERN:
            more = _literals(arg[3])
        elif op is kinds.BRANCH:
            more = [x for branch in arg[1] for x in _literals(branch)]
        elif op is kinds.MAX_REPEAT and arg[:2] == (0, 1):
            more = ["", *_literals(arg[2])]
            more = [GAP] if GAP in more else more
        elif op is kinds.MAX_REPEAT and arg[0] > 0:
            more = [x + GAP for x in _literals(arg[2])]
        elif op is kinds.AT:
            more = [""]
        else:
            more = [GAP]
        found = [a + b for a in found for b in more] if len(found) * len(more) <= MAX_ALTERNATIVES else [a + GAP for a in found]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case trigrams, one of which every matching text holds whole; None if there is no such query."""
    texts = [x.lower() for x in _literals(regex.parse(pattern))]
    sets = {frozenset(t for i in range(len(x) - 2) if GAP not in (t := x[i : i + 3])) for x in texts}
    return None if frozenset() in sets else sorted(sets, key=sorted)


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index, as rows of trigram and doc_id, of the given trigrams."""
    held = bind(F.lower("text"), lambda x: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(x, t)))
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidate_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each document that satisfies some rule's trigram query, the kinds of those rules."""
    clauses = [(r.kind, i, sorted(c)) for r in rules for i, c in enumerate(trigram_query(r.pattern) or [])]
    if not clauses:
        return docs.select("doc_id", F.array(F.lit("")).alias("kinds")).limit(0)
    wanted = docs.sparkSession.createDataFrame(
        [(kind, i, len(c), t) for kind, i, c in clauses for t in c], "kind string, clause int, needed int, trigram string"
    )
    postings = trigram_postings(docs, sorted({t for _, _, c in clauses for t in c})).distinct()
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("doc_id", "kind", "clause", "needed")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") == F.col("needed"))
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """The places where a rule matches, leftmost first and without overlap, in code points."""
    pattern = F.lit(rule.pattern)

    def spans(found: Column) -> Column:
        between, kept = F.split(text, rule.pattern), F.regexp_extract_all(text, pattern, F.lit(rule.group))
        start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,keep:boolean>>").alias("spans"))

        def step(b: Column, k: Column) -> Column:
            def add(a: Column, i: Column) -> Column:
                at = a["end"] + F.length(b[i])
                end = at + F.length(found[i])
                one = F.struct(at.alias("start"), end.alias("end"), (F.length(k[i]) >= rule.min_length).alias("keep"))
                return F.struct(end.alias("end"), F.concat(a["spans"], F.array(one)).alias("spans"))

            return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), start, add, lambda a: a["spans"])

        placed = F.filter(bind(between, lambda b: bind(kept, lambda k: step(b, k))), lambda s: s["keep"])
        return F.transform(
            placed,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(rule.kind).alias("kind")
            ),
        )

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    return bind(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.when(F.size(m) > 0, spans(m)).otherwise(none))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES, spans_col: str = "spans") -> DataFrame:
    """``docs`` with the places of its secrets, sorted by start and then by the rules' order.

    Reads doc_id and text; other columns pass through. A null text has no secrets. Rows with
    the same doc_id, or without one, are searched one by one.
    """
    own = docs.select(F.col("doc_id"), F.col("text"))
    found = candidate_rules(own, rules).select(F.col("doc_id").alias("_found_id"), F.col("kinds").alias("_found_kinds"))
    text = F.coalesce(docs["text"], F.lit(""))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    parts = [
        rule_spans(text, r, i)
        if trigram_query(r.pattern) is None
        else F.when(F.array_contains("_found_kinds", r.kind), rule_spans(text, r, i)).otherwise(none)
        for i, r in enumerate(rules)
    ]
    joined = docs.join(found, docs["doc_id"].eqNullSafe(found["_found_id"]), "left")
    return joined.withColumn(spans_col, F.sort_array(F.concat(*parts))).drop("_found_id", "_found_kinds")


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every stretch that spans cover replaced by a mark; touching spans keep one mark each."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(a: Column, s: Column) -> Column:
        before = F.substring(text, a["at"] + 1, s["start"] - a["at"])
        new = F.concat(a["parts"], F.array(before, F.lit(mark)))
        end = F.greatest(a["at"], s["end"]).alias("at")
        return F.struct(end, F.when(s["start"] >= a["at"], new).otherwise(a["parts"]).alias("parts"))

    rest = lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts and a digest for the base rules, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs).select("doc_id", "spans")
    of = lambda *names: F.filter("spans", lambda s: s["kind"].isin(*names))
    counts = [F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    base = F.sha2(span_list(of(*[r.kind for r in BASE_RULES])), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, span_list(F.col("spans")).alias("spans"))

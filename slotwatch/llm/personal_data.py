"""Finding and masking personal data by weak supervision, in DataFrame expressions only.

Patterns propose spans. Three labelers vote yes, no or abstain on each one: its
shape, lists of known values (gazetteers), and cue words before it. Expectation
maximisation over the counted vote combinations estimates how reliable each
labeler is for each kind, without hand-made labels. The resulting probabilities
train a naive Bayes span classifier on votes, length and digit share, which
decides on the looser kinds. Matches of the four checked kinds (email, ip, card,
phone) always count.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwatch.llm.tables import read_table, stored


@dataclass(frozen=True)
class Kind:
    """One kind of span. All fields but the name are regular expressions."""

    name: str
    pattern: str
    probe: str  # cheap test that every text with a match passes
    shape: str  # a well-formed value
    listed: str  # values with a known issuer, domain, name or key
    unlisted: str  # known values that are nobody's
    cue: str  # words before the span that announce it
    counter: str  # words before the span that announce something else


NEVER = r"(?!)"
GIVEN_NAMES = (
    "James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Mary|Patricia|Jennifer|Linda|Elizabeth|"
    "Barbara|Susan|Jessica|Sarah|Karen|Hans|Klaus|Jürgen|Wolfgang|Ursula|Monika|Sabine|Pierre|Philippe|Nathalie|"
    "Isabelle|Sylvie|Carlos|Javier|Miguel|Carmen|Dolores|Francisca"
)
#: The name of a secret and the sign before its value, as in `token=`, `token = ` and `"token": `.
SECRET_SIGN = r"""(?:password|passwd|pwd|secret|api_?key|token)["']?[ \t]*+[=:][ \t]*+"""

#: The order of the kinds settles the order of spans with the same start.
#: An email's local part can only begin where its run of characters begins or the
#: last match ended, which keeps long runs without an @ linear.
KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        r"@[A-Za-z0-9-]",
        r"@.*\.[A-Za-z]{2,}$",
        r"\.(com|org|net|edu|gov|info|de|fr|es|uk|eu)$",
        r"^(info|support|noreply|no-reply|contact)@",
        r"(mail|contact|write|schreib|écri|correo)",
        r"(git|ssh|scp) ?$",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"[0-9]\.[0-9]",
        r"^[1-9]",
        NEVER,
        r"^(0|10|127|192\.168)\.",
        r"(\bip\b|address|host|server|adresse)",
        r"(version|release|v|§|section) ?$",
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        r"[0-9](?:[ -]?[0-9]){13}",
        r"^([0-9]{14,19}|[0-9]{4}([ -][0-9]{2,6})+)$",
        r"^(4|5[1-5]|2[2-7]|3[47]|6)",
        NEVER,
        r"(card|visa|master|credit|karte|carte|tarjeta)",
        r"(isbn|order|invoice|tracking)",
    ),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        r"^\+[1-9]",
        r"^\+(1|7|[2-6][0-9]|8[1246]|9[0-58])",
        NEVER,
        r"(tel|phone|call|mobil|fax|anruf|appel|llam)",
        r"(\b[a-z] ?=|gmt|utc) ?$",
    ),
    Kind(
        "secret",
        r"(?i)\b" + SECRET_SIGN + r"""(?:"[^"\n]{8,}+"|'[^'\n]{8,}+'|[^\s,;]{8,})""",
        r"(?i)" + SECRET_SIGN,
        r"[=:](?=.*[0-9])(?=.*[A-Za-z])",
        r"(?i)(^(password|passwd|pwd)|\b[0-9a-f]{32,}\b)",
        r"(?i)(example|changeme|xxxx|\*\*\*\*|<|\$\{)",
        r"(login|user|credential|key|config)",
        r"(e\.g\.|example|placeholder)",
    ),
    Kind(
        "name",
        r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|" + GIVEN_NAMES + r")\.? \p{Lu}[\p{L}'-]++",
        r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?|" + GIVEN_NAMES + r")\.? \p{Lu}",
        r" \p{Lu}\p{Ll}{2,}$",
        r"^(" + GIVEN_NAMES + r")\b",
        NEVER,
        r"(name is|named|dear|signed|author|contact|heiße|appelle|llamo) ?$",
        r"(street|avenue|university|saint|platz) ?$",
    ),
]
CHECKED = 4  # the first kinds always count when their check passes
CONTEXT = 40
CERTAIN = 0.9
IMAGINED = 0.01  # weight of a prior observation, as a share of all spans of a kind
ABSTAIN, NO, YES = 0, 1, 2

_MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"


def _matches(text: Column, kind: Kind) -> Column:
    """Leftmost matches that do not overlap, with places in code points.

    The stretches between matches give the places: their lengths add up.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(found))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["between"])
        end = start + F.length(x["value"])
        before = F.lower(F.right(x["between"], F.lit(CONTEXT)))
        one = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(one)).alias("out"))

    none = F.array().cast(_MATCHES)
    pairs = F.arrays_zip(between.alias("between"), found.alias("value"))
    folded = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda state: state["out"])
    return F.when(text.rlike(kind.probe), folded).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _checked(kind: Kind, value: Column) -> Column:
    if kind.name == "ip":
        short = F.transform(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", ""))
        return F.forall(short, lambda part: (F.length(part) <= 3) & (part.try_cast("int") <= 255))
    if kind.name == "card":
        return F.when(F.length(_digits(value)).between(14, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind.name == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(kind.name == "email")


def _vote(yes: Column, no: Column) -> Column:
    return F.when(no, NO).when(yes, YES).otherwise(ABSTAIN)


def proposals(text: Column) -> Column:
    """Spans worth a decision: array of (start, kind, end, checked, features), by start and kind.

    Features: the votes on shape, known values and cues, then length and digit share in steps.
    """

    def describe(number: int, kind: Kind):
        def one(x: Column) -> Column:
            value = x["value"]
            features = F.array(
                F.when(value.rlike(kind.shape), YES).otherwise(NO),
                _vote(value.rlike(kind.listed), value.rlike(kind.unlisted)),
                _vote(x["before"].rlike(kind.cue), x["before"].rlike(kind.counter)),
                F.least(F.length(value) / 8, F.lit(5)).cast("int"),
                (F.length(_digits(value)) * 3 / F.length(value)).cast("int"),
            )
            return F.struct(
                x["start"].alias("start"),
                F.lit(number).alias("kind"),
                x["end"].alias("end"),
                F.coalesce(_checked(kind, value), F.lit(False)).alias("checked"),
                features.alias("features"),
            )

        return one

    whole = F.coalesce(text, F.lit(""))
    each = []
    for number, kind in enumerate(KINDS):
        spans = F.transform(_matches(whole, kind), describe(number, kind))
        each.append(F.filter(spans, lambda x: x["checked"]) if number < CHECKED else spans)
    return F.array_sort(F.concat(*each))


#: For each kind: weight of being personal data, then a weight for each value of each feature.
SpanWeights = dict[int, tuple[float, list[dict[int, float]]]]


def estimate_reliability(votes: dict[tuple[int, ...], float]) -> dict[tuple[int, ...], float]:
    """Probability that spans with given votes are personal data, by expectation maximisation until it settles.

    Starts from labelers that are right more often than wrong; a few imagined
    spans on either side keep every estimate away from 0 and 1. Their number
    grows with the real ones, so only the shares of the votes matter.
    """
    labelers, total = len(next(iter(votes))), sum(votes.values())
    shares = {vote: n / total for vote, n in votes.items()}
    share = 0.5
    says = [[{ABSTAIN: 0.4, NO: 0.4, YES: 0.2}, {ABSTAIN: 0.4, NO: 0.1, YES: 0.5}] for _ in range(labelers)]
    likely = dict.fromkeys(votes, 0.0)
    moved = 1.0
    while moved > 1e-9:
        moved = 0.0
        for vote in votes:
            no, yes = 1 - share, share
            for labeler, v in enumerate(vote):
                no, yes = no * says[labeler][0][v], yes * says[labeler][1][v]
            moved = max(moved, abs(yes / (no + yes) - likely[vote]))
            likely[vote] = yes / (no + yes)
        personal = sum(n * likely[vote] for vote, n in shares.items())
        share = (personal + 2 * IMAGINED) / (1 + 4 * IMAGINED)
        for labeler in range(labelers):
            for truth, mass in ((0, 1 - personal), (1, personal)):
                for v in (ABSTAIN, NO, YES):
                    said = sum(
                        n * (likely[vote] if truth else 1 - likely[vote])
                        for vote, n in shares.items()
                        if vote[labeler] == v
                    )
                    prior = {ABSTAIN: 4, NO: 1 if truth else 4, YES: 5 if truth else 2}[v]
                    says[labeler][truth][v] = (said + prior * IMAGINED) / (mass + 10 * IMAGINED)
    return likely


def span_weights(counts: dict[tuple[int, ...], float]) -> tuple[float, list[dict[int, float]]]:
    """Naive Bayes weights of one kind from the number of spans with each combination of features.

    Multiplying all counts changes no weight. A value too rare to tell weighs next to nothing.
    """
    votes: dict[tuple[int, ...], float] = defaultdict(float)
    for features, n in counts.items():
        votes[features[:3]] += n
    likely, total = estimate_reliability(votes), sum(votes.values())
    personal = sum(n * likely[vote] for vote, n in votes.items()) / total
    sides = [(side + IMAGINED) / (1 + 2 * IMAGINED) for side in (1 - personal, personal)]
    tables: list[dict[int, list[float]]] = [
        defaultdict(lambda: [IMAGINED * side for side in sides]) for _ in next(iter(counts))
    ]
    for features, n in counts.items():
        for table, value in zip(tables, features):
            table[value][0] += n / total * (1 - likely[features[:3]])
            table[value][1] += n / total * likely[features[:3]]
    odds = math.log(sides[1] / sides[0])
    return odds, [{v: math.log(yes / no) - odds for v, (no, yes) in t.items()} for t in tables]


def fit(proposed: DataFrame) -> SpanWeights:
    """Train the span classifier on rows with a `proposed` column (see `proposals`).

    Every distinct combination of kind and features is counted over all rows;
    there are at most 6 x 18 x 6 x 4 of them, whatever the number of documents.
    """
    span = proposed.select(F.explode("proposed").alias("span"))
    counted = span.groupBy(F.col("span.kind").alias("kind"), F.col("span.features").alias("features")).count().collect()
    counts: dict[int, dict[tuple[int, ...], float]] = defaultdict(dict)
    for row in counted:
        counts[row["kind"]][tuple(row["features"])] = row["count"]
    return {kind: span_weights(own) for kind, own in counts.items()}


def accepted(proposed: Column, weights: SpanWeights) -> Column:
    """The proposals that are personal data: checked ones, and those the classifier is sure of."""

    def personal(x: Column) -> Column:
        sure = F.lit(False)
        for kind, (odds, tables) in weights.items():
            if kind < CHECKED:
                continue
            score = F.lit(odds)
            for i, table in enumerate(tables):
                weight = F.lit(0.0)
                for value, w in table.items():
                    weight = F.when(x["features"][i] == value, w).otherwise(weight)
                score = score + weight
            sure = F.when(x["kind"] == kind, score > math.log(CERTAIN / (1 - CERTAIN))).otherwise(sure)
        return x["checked"] | sure

    return F.filter(proposed, personal)


def _kind_name(number: Column, upper: bool = False) -> Column:
    names = [kind.name.upper() if upper else kind.name for kind in KINDS]
    return F.array(*map(F.lit, names))[number]


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind, as in <EMAIL>; spans that overlap become one."""

    def join(out: Column, x: Column) -> Column:
        last = F.element_at(out, -1)
        longer = F.struct(last["start"].alias("start"), last["kind"].alias("kind"), F.greatest(last["end"], x["end"]).alias("end"))
        own = F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"))
        overlaps = (F.size(out) > 0) & (F.get(out, F.size(out) - 1)["end"] > x["start"])
        return F.when(overlaps, F.concat(F.slice(out, F.lit(1), F.size(out) - 1), F.array(longer))).otherwise(
            F.concat(out, F.array(own))
        )

    apart = F.aggregate(spans, F.array().cast("array<struct<start:int,kind:int,end:int>>"), join)

    def render(held: Column) -> Column:
        def piece(x: Column, i: Column) -> Column:
            begin = F.coalesce(F.get(held, i - 1)["end"], F.lit(0))
            return F.concat(
                F.substring(text, begin + 1, x["start"] - begin), F.lit("<"), _kind_name(x["kind"], True), F.lit(">")
            )

        tail = F.substring(text, F.element_at(held, -1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(held, piece), ""), tail)

    return F.when(F.size(spans) == 0, text).otherwise(render(apart))


def mask_documents(documents: DataFrame) -> DataFrame:
    """All documents and columns, with personal data in `text` replaced by its kind; NULL stays NULL."""
    weights = fit(stored(documents.select(proposals(F.col("text")).alias("proposed")).where(F.size("proposed") > 0), "spans"))
    spans = accepted(proposals(F.col("text")), weights)
    return documents.withColumn("text", masked(F.col("text"), spans))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document; a NULL text has none."""
    documents = read_table(spark, data_dir, "documents")
    proposed = stored(documents.select("doc_id", proposals(F.col("text")).alias("proposed")), "spans")
    found = proposed.select("doc_id", accepted(F.col("proposed"), fit(proposed)).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", _kind_name(x["kind"]), x["start"], x["end"])), ",")

    def count(number: int) -> Column:
        return F.size(F.filter("spans", lambda x: x["checked"] & (x["kind"] == number))).cast("long")

    counts = [count(number).alias(f"n_{kind.name}") for number, kind in enumerate(KINDS[:CHECKED])]
    checked = F.filter("spans", lambda x: x["checked"])
    return found.select("doc_id", *counts, F.sha2(listed(checked), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

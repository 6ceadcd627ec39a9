"""Personal data in documents: strict patterns, and looser ones judged by weak supervision.

Strict matches (e-mail and IP addresses, card and phone numbers) are always reported. Looser forms,
such as "name (at) host" or a phone number without country code, are ambiguous. Labelers vote on
every strict and loose candidate: patterns on its form, gazetteers of known domains and number
ranges, and cue words around it. A label model estimates their reliability by
expectation-maximisation over all candidates of the corpus, and a logistic classifier trained on the
resulting probabilities decides about the loose ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm.common import let, read_table, saved
from shopmetrics.llm.label_model import fit_label_model
from shopmetrics.llm.spans import listed, matches, overlaps

# A match can only start where a run of its first character class starts or the last match ended.
# Saying so, and never giving characters back, keeps the search linear in very long runs.
EMAIL = "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
IP = "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}"
CARD = "[0-9](?:[\\x20-]?[0-9]){15,}+"
PHONE = "\\+[0-9][\\x20().0-9-]+[0-9]"
LOOSE_EMAIL = "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\\x20?[\\[(]at[\\])]\\x20?[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
LOOSE_PHONE = "(?<![0-9+.-])\\(?[0-9]{3}\\)?[\\x20.-][0-9]{3}[\\x20.-][0-9]{4}(?![0-9.-])"

# Kinds in the order in which spans are listed; the first four are strict.
KINDS = ("email", "ip", "card", "phone", "loose_email", "loose_phone")
STRICT = 4

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
# Common top-level domains, first digits of card issuers, and area codes that exist in dialling plans.
KNOWN_FORMS = {
    "email": "(?i)\\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", "ip": "^(?!0|127|255)",
    "card": "^(4|5[1-5]|2[2-7]|3[47]|6011|65)", "phone": "^\\+(1|3[0-9]|4[0-9]|5[0-9]|6[0-6]|7|8[1246]|9[0-58])",
    "loose_email": "(?i)\\.(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$", "loose_phone": "^\\(?[2-9]",
}
CUES = {
    "email": "(?i)mail|correo|contact|write|schreib|écri", "ip": "(?i)\\bip\\b|host|server|address|client",
    "card": "(?i)card|visa|credit|tarjeta|carte|karte", "phone": "(?i)phone|tel|call|mobile|fax|appel|anruf",
}
CUES |= {"loose_email": CUES["email"], "loose_phone": CUES["phone"]}
OTHER_MEANING = "(?i)(version|isbn|order|invoice|ref|page|§|no\\.)\\W{0,3}$"

FOUND_TYPE = "array<struct<kind_no:int,start:bigint,end:bigint,kind:string,votes:array<int>>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check digit rule of card numbers."""
    values = F.transform(F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""), lambda c: c.cast("int"))
    total = F.aggregate(F.transform(values, lambda v, i: F.when(i % 2 == 0, v).otherwise(
        2 * v - F.when(v > 4, 9).otherwise(0))), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def _votes(span: Column, kind: str, strict: bool) -> Column:
    yes_or_no = lambda test: F.when(test, 1).otherwise(-1)
    yes_or_none = lambda test: F.when(test, 1).otherwise(0)
    attached = F.substring(span["before"], -1, 1).rlike("[\\p{L}\\p{N}_]") | span["after"].rlike("^[\\p{L}\\p{N}_]")
    return F.array(
        F.lit(1 if strict else 0), yes_or_no(span["match"].rlike(KNOWN_FORMS[kind])),
        yes_or_none(span["before"].rlike(CUES[kind])), F.when(attached, -1).otherwise(1),
        F.when(span["before"].rlike(OTHER_MEANING), -1).otherwise(0))


def _tagged(spans: Column, kind_no: int) -> Column:
    kind = KINDS[kind_no]
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind_no).alias("kind_no"), s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"),
        _votes(s, kind, kind_no < STRICT).alias("votes")))


def candidates(text: Column) -> Column:
    """Strict and loose candidates of a whole text by kind and start, with the labelers' votes."""
    text = F.coalesce(text, F.lit(""))
    spans = [
        matches(text, EMAIL),
        F.filter(matches(text, IP), lambda s: s["match"].rlike(f"^{BYTE}(?:\\.{BYTE}){{3}}$")),
        F.filter(matches(text, CARD), lambda s: let(_digits(s["match"]), lambda d: (
            F.length(d) <= 19) & passes_luhn(d))),
        F.filter(matches(text, PHONE), lambda s: F.length(_digits(s["match"])).between(8, 15)),
        matches(text, LOOSE_EMAIL), matches(text, LOOSE_PHONE)]
    return F.concat(*[_tagged(s, no) for no, s in enumerate(spans)]).cast(FOUND_TYPE)


def _features(votes: Column, kind_no: Column) -> list[Column]:
    n_labelers = 5
    return [F.get(votes, j).cast("double") for j in range(n_labelers)] + [
        (kind_no == k).cast("double") for k in range(STRICT, len(KINDS))]


def train_span_classifier(found: DataFrame) -> tuple[float, list[float]]:
    """Intercept and weights of the classifier, from all candidates in rows of (found). Candidates are
    first counted by kind and votes, so training works on a few hundred weighted rows at most. Without
    loose candidates there is nothing to decide, and all weights are zero."""
    counts = saved(found.select(F.explode("found").alias("c")).groupBy("c.kind_no", "c.votes").count())
    rows = counts.collect()
    if not any(r.kind_no >= STRICT for r in rows):
        return 0.0, [0.0] * (5 + len(KINDS) - STRICT)
    combinations: dict[tuple[int, ...], int] = {}
    for r in rows:
        combinations[tuple(r.votes)] = combinations.get(tuple(r.votes), 0) + r["count"]
    model = fit_label_model(combinations)
    odds = reduce(lambda a, b: a + b, [
        F.element_at(F.create_map(*[F.lit(x) for pair in evidence.items() for x in pair]), F.get("votes", F.lit(j)))
        for j, evidence in enumerate(model.evidence)], F.lit(model.prior))
    probability = 1 / (1 + F.exp(-odds))
    weighted = counts.withColumn("probability", probability).select(
        array_to_vector(F.array(*_features(F.col("votes"), F.col("kind_no")))).alias("features"),
        F.explode(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("count") * F.col("probability")).alias("weight")),
                          F.struct(F.lit(0.0).alias("label"), (F.col("count") * (1 - F.col("probability"))).alias("weight"))
                          )).alias("target")).select("features", "target.*").filter("weight > 0")
    fitted = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=50).fit(weighted)
    return float(fitted.intercept), [float(w) for w in fitted.coefficients]


def personal_spans(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Personal data of every document row: doc_id and spans (kind_no, start, end, kind, votes).

    Null texts have no spans and repeated rows are reported one by one. Strict spans are always
    there; loose ones only if the classifier accepts them and they overlap no strict one.
    """
    found = saved(docs.select("doc_id", candidates(F.col("text")).alias("found")))
    intercept, weights = train_span_classifier(found)
    strict = F.filter("found", lambda s: s["kind_no"] < STRICT)
    score = lambda s: reduce(lambda a, b: a + b, [
        F.lit(w) * x for w, x in zip(weights, _features(s["votes"], s["kind_no"]))], F.lit(intercept))
    return found.withColumn("strict", strict).select("doc_id", F.filter("found", lambda s: (
        s["kind_no"] < STRICT) | (1 / (1 + F.exp(-score(s))) >= least_probability) & ~overlaps(s, F.col("strict"))
    ).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    found = personal_spans(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in KINDS[:STRICT]], F.sha2(listed(
        F.filter("spans", lambda s: s["kind_no"] < STRICT)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

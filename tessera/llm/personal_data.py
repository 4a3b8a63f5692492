"""Find personal data in texts: patterns propose spans, checksums confirm them, nearby words add evidence.

Everything is built from Spark SQL functions, row by row, so nothing is shuffled and no text leaves
the JVM.  Patterns are possessive and start only at the edge of a run of characters, so that their
time grows with the length of a text and not with its square.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before and after a span in which words count as evidence.
CONTEXT_CHARS = 40
#: Spans that score less are not reported.
LEAST_SCORE = 0.5
_BLOCK = 256


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits satisfies the Luhn checksum of payment cards."""
    # Every second digit from the right counts double; of two-digit products the digits are added.
    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""),
                    lambda c, i: F.when(i % 2 == 0, c).otherwise(F.translate(c, "0123456789", "0246813579")).cast("int")),
        F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def passes_mod_97(code: Column) -> Column:
    """Whether an international bank account number satisfies its mod-97 checksum."""
    code = F.regexp_replace(code, " ", "")
    moved = F.concat(F.substring(code, 5, 40), F.substring(code, 1, 4))
    remainder = F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + c.cast("int")) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97).cast("int"))
    return remainder == 1


def _ip_parts(match: Column) -> Column:
    part = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    return match.rlike(rf"^{part}\.{part}\.{part}\.{part}$")


def _has_digits(least: int, most: int):
    return lambda match: F.length(_digits(match)).between(least, most)


def _card(match: Column) -> Column:
    # Only strings short enough to be a card are summed.
    return F.when(_has_digits(12, 19)(match), passes_luhn(_digits(match))).otherwise(False)


def _secret(match: Column) -> Column:
    # Ordinary words and plain numbers repeat few kinds of characters; keys mix digits and letters.
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` proposes spans and ``valid`` confirms them.  A valid span scores ``score``, and
    ``context_score`` more if one of the words of ``context`` stands near it.  ``needs`` is a
    pattern that any text with such a span matches; it saves the search in other texts.
    """

    name: str
    pattern: str
    valid: object
    score: float
    context: str
    context_score: float = 0.3
    needs: str = "[0-9]"


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.7, "mail|contact|write", needs="@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _ip_parts, 0.6, "ip|address|host|server|login", needs=r"[0-9]\.[0-9]"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", _card, 0.7, "card|visa|credit|payment", needs="[0-9][0-9 -]{10}"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _has_digits(9, 15), 0.6, "phone|call|tel|mobile|fax", needs=r"\+[0-9]"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?+[A-Z0-9]){11,30}+(?![A-Za-z0-9])", passes_mod_97, 0.7,
         "iban|account|bank", needs="[A-Z]{2}[0-9]{2}"),
    Kind("social_security", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         lambda m: F.lit(True), 0.3, "ssn|social security", needs="[0-9]-[0-9]{2}-[0-9]"),
    Kind("secret", r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{20,200}+(?![A-Za-z0-9_+/-])", _secret, 0.2,
         "token|secret|password|passwd|api[_ -]?key|access[_ -]?key|private[_ -]?key", needs="[A-Za-z0-9_+/-]{20}"),
)


def _running_totals(lengths: Column) -> Column:
    """Sum of the entries before each entry of an array, and of all of them.

    Worked out in blocks, since appending to an array copies it.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / _BLOCK).cast("int")),
                         lambda b: F.slice(lengths, b * _BLOCK + 1, F.lit(_BLOCK)))
    sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x))
    return F.flatten(F.transform(
        F.arrays_zip(blocks.alias("block"), F.transform(sums, lambda _, i: F.aggregate(
            F.slice(sums, F.lit(1), i), F.lit(0), lambda a, x: a + x)).alias("before")),
        lambda z: F.aggregate(z["block"], F.array(z["before"]),
                              lambda done, x: F.array_append(done, F.element_at(done, -1) + x),
                              lambda done: F.slice(done, F.lit(1), F.size(done) - 1))))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, least_score: float = LEAST_SCORE) -> DataFrame:
    """Add the personal data found in ``text`` to ``docs`` as the column ``personal_data``.

    That is an array of (kind, start, end, score), ordered by start and then in the order of
    ``kinds``; start counts characters from 0 and end is the first character behind the span.
    Matches of one kind never overlap; those of different kinds can.  Null and empty texts have an
    empty array.  All rows and columns of ``docs`` are kept as they are, repeated ones too, but for
    a column that is itself called ``personal_data``: the result takes its place.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != "personal_data"]
    work = docs.select(F.struct(*others).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    work = work.select("row", "text", *(
        F.when(F.col("text").rlike(k.needs), F.regexp_extract_all("text", F.lit(k.pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias(k.name) for k in kinds))
    # The text between the matches gives their places and the words around them.
    work = work.select("row", *(k.name for k in kinds), *(
        F.when(F.size(k.name) > 0, F.split("text", k.pattern, -1)).alias(f"{k.name}_gaps") for k in kinds))
    work = work.select("row", *(k.name for k in kinds), *(f"{k.name}_gaps" for k in kinds), *(
        F.when(F.size(k.name) > 0, F.zip_with(k.name, f"{k.name}_gaps", lambda m, gap: (
            F.coalesce(F.length(gap), F.lit(0)) + F.coalesce(F.length(m), F.lit(0))))).alias(f"{k.name}_lengths") for k in kinds))
    work = work.select("row", *(k.name for k in kinds), *(f"{k.name}_gaps" for k in kinds), *(
        F.when(F.size(k.name) > 0, _running_totals(F.col(f"{k.name}_lengths"))).alias(f"{k.name}_starts") for k in kinds))

    def spans(order: int, kind: Kind) -> Column:
        gaps, starts = F.col(f"{kind.name}_gaps"), F.col(f"{kind.name}_starts")

        def span(match: Column, i: Column) -> Column:
            near = F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)))
            evidence = near.rlike(rf"(?i)(?<![a-z])(?:{kind.context})")
            start = F.get(starts, i) + F.length(F.get(gaps, i))
            score = F.when(kind.valid(match), F.lit(kind.score) + F.when(evidence, kind.context_score).otherwise(0.0)).otherwise(0.0)
            return F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(kind.name).alias("kind"),
                            (start + F.length(match)).alias("end"), F.round(score, 2).alias("score"))
        return F.coalesce(F.filter(F.transform(kind.name, span), lambda s: s["score"] >= least_score), F.array())

    found = F.array_sort(F.concat(*(spans(i, k) for i, k in enumerate(kinds))))
    return work.select("row.*", F.transform(found, lambda s: F.struct(s["kind"], s["start"], s["end"], s["score"])).alias("personal_data"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span of ``find_personal_data`` replaced by its kind in angle brackets.

    Of spans that overlap, the first stays and the others' remaining characters go with it.
    """
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    out = F.aggregate(spans, start, lambda state, s: F.when(s["start"] >= state["at"], F.struct(
        F.concat(state["done"], text.substr(state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">")).alias("done"),
        s["end"].alias("at"))).otherwise(F.struct(state["done"].alias("done"), F.greatest(state["at"], s["end"]).alias("at"))))
    return F.when(text.isNotNull(), F.concat(out["done"], text.substr(out["at"] + 1, F.length(text))))


def span_list(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

"""Column expressions for each type of value generator.

A generator reads its parameters as `rule["name"]`. The rule is a struct column when multiple specs share a
query plan, and a set of literals when a spec has its own plan. Both produce the same values.
"""

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import int_div, let
from tablewright.functions.draws import Draws, Seed
from tablewright.functions.text import EPOCH


class Rule(Protocol):
    def __getitem__(self, name: str) -> Column: ...


Generator = Callable[[Rule, Draws], Column]


def uniform(rule: Rule, draws: Draws) -> Column:
    """Sample an integer uniformly from `[first, first + span)`."""
    return rule["first"] + draws.below(rule["span"])


def wide_uniform(rule: Rule, draws: Draws) -> Column:
    """Sample an integer from `[low, high]` when the range is too wide for a single hash."""
    parts = [
        F.lpad(draws.below(10**width, "d", index), width, "0")
        for index, width in enumerate((10, 10, 9, 9))
    ]
    return rule["low"] + F.concat(*parts).cast("decimal(38, 0)") % (
        rule["high"] - rule["low"] + 1
    )


def sequence(rule: Rule, draws: Draws) -> Column:
    return rule["first"] + rule["step"] * draws.row_no


def sequence_member(rule: Rule, draws: Draws) -> Column:
    """Sample a value from another dataset's sequence without reading that dataset."""
    return rule["first"] + rule["step"] * draws.below(rule["span"])


def decimal(rule: Rule, draws: Draws) -> Column:
    """Sample an unscaled integer and format it as a decimal (`unit` is 10^scale). A cast would need a fixed scale."""

    def format_decimal(unscaled: Column) -> Column:
        int_part = int_div(F.abs(unscaled), rule["unit"])
        fraction = F.abs(unscaled) % rule["unit"] + rule["unit"]
        fraction_suffix = F.overlay(fraction.cast("string"), F.lit("."), 1)
        return F.concat(
            F.when(unscaled < 0, "-").otherwise(""),
            int_part.cast("string"),
            fraction_suffix,
        )

    return let(uniform(rule, draws), format_decimal)


def wide_number(rule: Rule, draws: Draws) -> Column:
    scale = rule["scale"]

    def format_decimal(unscaled: Column) -> Column:
        digits = F.abs(unscaled).cast("string")
        int_part = F.when(
            F.length(digits) > scale, F.left(digits, F.length(digits) - scale)
        ).otherwise("0")
        fraction_suffix = F.when(
            scale > 0, F.concat(F.lit("."), F.lpad(F.right(digits, scale), scale, "0"))
        )
        return F.concat_ws("", F.when(unscaled < 0, "-"), int_part, fraction_suffix)

    return let(wide_uniform(rule, draws), format_decimal)


def huge_number(rule: Rule, draws: Draws) -> Column:
    """Sample using doubles when the bounds exceed the maximum decimal precision."""
    low, high = (rule["values"][index] for index in (0, 1))
    weight = (draws.below(1 << 40) + 0.5) / (1 << 40)
    value = low.cast("double") * (1 - weight) + high.cast("double") * weight
    return F.printf(F.concat(F.lit("%."), rule["scale"], F.lit("f")), value)


def date(rule: Rule, draws: Draws) -> Column:
    return F.date_from_unix_date(uniform(rule, draws).cast("int"))


def timestamp(rule: Rule, draws: Draws) -> Column:
    return timestamp_from_epoch_seconds(uniform(rule, draws))


def timestamp_from_epoch_seconds(seconds: Column) -> Column:
    return F.expr(EPOCH) + seconds.cast("interval second")


def choice(rule: Rule, draws: Draws) -> Column:
    """Sample a weighted value by binary search for the first cumulative weight bound at or above a random draw."""

    def bisect_left(target: Column) -> Column:
        def advance(offset: Column, stride: Column) -> Column:
            return F.when(
                F.get(rule["top_tickets"], offset + stride - 1) < target,
                offset + stride,
            ).otherwise(offset)

        return F.aggregate(rule["strides"], F.lit(0), advance)

    return F.get(rule["values"], let(draws.below(rule["span"]), bisect_left))


def unweighted_choice(rule: Rule, draws: Draws) -> Column:
    """Like `choice` with all weights equal to 1, so the random draw is the array index."""
    return F.get(rule["values"], draws.below(rule["span"]).cast("int"))


def pattern_token_regex(seed: Seed) -> str:
    """Return the regex that splits a format pattern into tokens needing at most one random draw each.

    Portable mode draws per character position. Otherwise a single draw covers a run of digits.
    """
    return r"(?s)." if seed.portable else r"#{1,9}|\?|[^#?]+"


def random_digits(count: Column, position: Column | int, draws: Draws) -> Column:
    return F.lpad(
        draws.below(F.pow(10, count).cast("bigint"), "p", position), count, "0"
    )


def random_uppercase_letter(position: Column | int, draws: Draws) -> Column:
    return F.char(ord("A") + draws.below(26, "p", position))


def fill_pattern(tokens: Column, draws: Draws) -> Column:
    """Concatenate pattern tokens, replacing each `#` with a random digit and `?` with a random uppercase letter."""

    def fill_token(token: Column, position: Column) -> Column:
        case_expr = F.when(token == "?", random_uppercase_letter(position, draws))
        return case_expr.when(
            token.startswith("#"), random_digits(F.length(token), position, draws)
        ).otherwise(token)

    return F.array_join(F.transform(tokens, fill_token), "")


def pattern(rule: Rule, draws: Draws) -> Column:
    return fill_pattern(rule["pieces"], draws)


def uuid(rule: Rule, draws: Draws) -> Column:
    def draw_hex(index: int, width: int, start: int, span: int) -> Column:
        return F.lpad(F.hex(start + draws.below(span, "u", index)), width, "0")

    version = draw_hex(2, 4, 0x4000, 0x1000)
    variant = draw_hex(3, 4, 0x8000, 0x4000)
    groups = [
        draw_hex(0, 8, 0, 16**8),
        draw_hex(1, 4, 0, 16**4),
        version,
        variant,
        draw_hex(4, 12, 0, 16**12),
    ]
    return F.lower(F.concat_ws("-", *groups))


def words(rule: Rule, draws: Draws) -> Column:
    vocabulary = rule["values"]
    word_count = (rule["first"] + draws.below(rule["span"], "len")).cast("int")

    def sample_word(position: Column) -> Column:
        return F.get(
            vocabulary, draws.below(F.size(vocabulary), "w", position).cast("int")
        )

    return F.array_join(F.transform(F.sequence(F.lit(1), word_count), sample_word), " ")


def is_filled(rule: Rule, draws: Draws) -> Column:
    """Return whether a cell should be non-null, based on `null_pct`. This draw is independent of the value."""
    return draws.below(100, "n") >= rule["null_pct"]


# Lookups and SQL expressions are handled separately because they need a join or other columns.
GENERATORS: dict[str, Generator] = {
    "sequence": sequence,
    "sequence_member": sequence_member,
    "int": uniform,
    "decimal": decimal,
    "wide_number": wide_number,
    "huge_number": huge_number,
    "date": date,
    "timestamp": timestamp,
    "choice": choice,
    "pattern": pattern,
    "uuid": uuid,
    "words": words,
}

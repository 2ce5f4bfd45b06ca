"""Parse package descriptions.

A description lists packaging levels from outermost to innermost, such as ``10 VIAL in 1 CARTON (code) / 5 mL in 1
VIAL``. Kit components follow, separated by asterisks: ``* 2 BAG (code)``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    get,
    greatest,
    least,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    sequence,
    size,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    trim,
    try_multiply,
    zeroifnull,
)

from rxgap.functions.columns import ColumnOrName

# Captures the amount and unit at the start of a packaging level, before "in 1 <container>".
_PACKAGE_LEVEL_PATTERN = r"(?is)\A([0-9]+(?:\.[0-9]+)?|\.[0-9]+) (.+?) in 1 "

# One band per power of ten.
SIZE_BANDS = ("under 10", "10 to 99", "100 to 999", "1000 or more")

# Decimal digits per limb in long multiplication; small enough that sums of limb products fit in 64 bits.
_LIMB_DIGITS = 5


def named_codes(description: ColumnOrName) -> Column:
    """Extract the distinct codes in parentheses: the package's own code and those of its contents."""
    return array_distinct(regexp_extract_all(description, lit(r"\(([^()]*)\)"), 1))


def parse_package_levels(description: ColumnOrName) -> Column:
    """Parse each level into ``amount`` and ``unit`` strings. Both are empty if the level is malformed."""
    levels = transform(
        split(substring_index(description, "*", 1), " / "), lambda level: trim(level)
    )
    return transform(
        levels,
        lambda level: struct(
            regexp_extract(level, _PACKAGE_LEVEL_PATTERN, 1).alias("amount"),
            regexp_extract(level, _PACKAGE_LEVEL_PATTERN, 2).alias("unit"),
        ),
    )


def classify_size_band(amounts: Column) -> Column:
    """Return the size band for the product of an array of decimal strings.

    Floating-point error would misclassify boundary sizes such as 0.1 x 100, so the amounts are
    multiplied as unscaled integers and the scale is tracked separately. This is exact at any precision.
    """
    decimal_type = "decimal(38,0)"
    factors = transform(amounts, lambda amount: replace(amount, lit(".")))
    decimal_product = aggregate(
        factors,
        lit(1).cast(decimal_type),
        lambda acc, factor: try_multiply(acc, factor.try_cast(decimal_type)),
    )
    scale = aggregate(
        amounts,
        lit(0),
        lambda acc, amount: acc + length(split_part(amount, lit("."), lit(2))),
    )
    magnitude = (
        length(coalesce(decimal_product.cast("string"), _big_integer_product(factors)))
        - 1
        - scale
    )
    return get(
        lit(list(SIZE_BANDS)),
        least(greatest(magnitude, lit(0)), lit(len(SIZE_BANDS) - 1)),
    )


def _big_integer_product(factors: Column) -> Column:
    """Multiply integers whose product overflows the decimal type, returning a string without leading zeros."""

    def to_limbs(digits: Column) -> Column:
        groups = regexp_extract_all(reverse(digits), lit(f".{{1,{_LIMB_DIGITS}}}"), 0)
        return transform(groups, lambda group: reverse(group).cast("bigint"))

    product = aggregate(
        transform(factors, to_limbs),
        array(lit(1)).cast("array<bigint>"),
        _multiply_limbs,
    )
    groups = transform(
        reverse(product), lambda limb: lpad(limb.cast("string"), _LIMB_DIGITS, "0")
    )
    return ltrim(array_join(groups, ""), lit("0"))


def _multiply_limbs(left: Column, right: Column) -> Column:
    """Multiply two integers stored as limb arrays, least significant limb first."""
    zero = lit(0).cast("bigint")
    base = lit(10**_LIMB_DIGITS)

    def sum_partial_products(position: Column) -> Column:
        terms = transform(
            right, lambda limb, index: limb * zeroifnull(get(left, position - index))
        )
        return aggregate(terms, zero, lambda acc, term: acc + term)

    def propagate_carry(acc: Column, total: Column) -> Column:
        total = total + acc["carry"]
        limbs = array_append(acc["limbs"], total % base)
        return struct(
            limbs.alias("limbs"), call_function("div", total, base).alias("carry")
        )

    sums = transform(
        sequence(lit(0), size(left) + size(right) - 1), sum_partial_products
    )
    initial_state = struct(
        array().cast("array<bigint>").alias("limbs"), zero.alias("carry")
    )
    return aggregate(sums, initial_state, propagate_carry)["limbs"]

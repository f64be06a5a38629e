"""Lead traits, formatted as `kind: value`, that can be used as rules for filtering test records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIT_SEPARATOR = ": "


def trait_values() -> dict[str, Column]:
    """Map each trait kind to an array column of the lead's values."""
    email = F.lower(F.trim("customer_email"))
    address = F.when(email.contains("@"), email)
    domain = F.substring_index(address, "@", -1)
    key_digit_count = F.length(F.regexp_replace("contact_key", "[^0-9]+", ""))
    return {
        "source is": F.array("source"),
        "name has word": _distinct_words("customer_name"),
        "phone has word": _distinct_words("customer_phone"),
        "email domain is": F.array(domain),
        "email domain starts with": F.array(F.substring_index(domain, ".", 1)),
        "email name looks like": F.array(
            _mask_numbers(F.substring_index(address, "@", 1))
        ),
        "contact key has digits": F.array(key_digit_count.cast("string")),
    }


def has_trait(trait: str) -> Column:
    """Check whether a lead has a trait such as `phone has word: eval`."""
    kind, _, value = trait.partition(TRAIT_SEPARATOR)
    values_by_kind = trait_values()
    if kind not in values_by_kind:
        raise ValueError(f"{trait!r} starts with none of: {', '.join(values_by_kind)}")
    return F.array_contains(values_by_kind[kind], value)


def _distinct_words(col_name: str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(col_name), F.lit(r"\p{L}+"), 0)
    )


def _mask_numbers(text: Column) -> Column:
    """Mask digit sequences so that `qa17` and `qa204` map to the same trait."""
    return F.regexp_replace(text, "[0-9]+", "#")

"""Rules for distinguishing test and QA records from real leads."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, product
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.reuse import built_once
from leadflow.functions.traits import has_trait


@dataclass(frozen=True)
class QaRules:
    """Patterns that identify test traffic in the contact columns.

    Matching ignores ASCII case and does not trim whitespace.
    """

    # Values that the team's monitors and testers enter in the contact form.
    phone_prefixes: tuple[str, ...] = ("eval-", "audit", "test-", "post")
    name_fragments: tuple[str, ...] = ("test",)
    name_prefixes: tuple[str, ...] = ("web visitor",)
    email_suffixes: tuple[str, ...] = ("@test.com", "@test.example")
    short_key_digits: int = 3

    # Additional rules in the format returned by `propose_qa_rules`, such as `source is: monitor`.
    traits: tuple[str, ...] = ()

    @built_once
    def is_marked(self) -> Column:
        """Check whether a row matches any test traffic rule; never null."""
        return F.coalesce(_any(self._text_rules().values()), F.lit(False))

    @built_once
    def is_clean(self) -> Column:
        """Check whether a row counts as a real lead; never null.

        Rows with a null name or contact key are excluded because they cannot be ruled out as tests.
        """
        has_identifiers = (
            F.col("customer_name").isNotNull() & F.col("contact_key").isNotNull()
        )
        return has_identifiers & ~self.is_marked()

    def verdict(self) -> Column:
        """Return the first matching rejection reason, or `kept` if none applies."""
        name, phone, email = map(
            F.col, ("customer_name", "customer_phone", "customer_email")
        )
        rejection_rules = self._text_rules() | {
            "no_contact": F.coalesce(name, phone, email).isNull(),
            "null_name": name.isNull(),
            "null_key": F.col("contact_key").isNull(),
        }
        reasons = (
            F.when(condition, reason) for reason, condition in rejection_rules.items()
        )
        return F.coalesce(*reasons, F.lit("kept"))

    def _text_rules(self) -> dict[str, Column]:
        """Build the regex rules, each guarded by a cheap byte-level prefilter that most rows fail.

        Every query runs this filter, and the regexes alone would cost as much as the scan.
        """
        key = F.col("contact_key")
        is_short_key = (F.octet_length(key) <= self.short_key_digits + 1) & key.rlike(
            rf"^\+?(?=[0-9])[0-9]{{0,{self.short_key_digits}}}\z"
        )
        return {
            "test_phone": _starts_with("customer_phone", self.phone_prefixes),
            "test_name": _contains("customer_name", self.name_fragments),
            "web_visitor": _starts_with("customer_name", self.name_prefixes),
            "test_email": _contains("customer_email", self.email_suffixes, at_end=True),
            "short_key": is_short_key,
            **{trait: has_trait(trait) for trait in self.traits},
        }


DEFAULT_RULES = QaRules()


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _starts_with(col_name: str, prefixes: Sequence[str]) -> Column:
    first_char_codes = [
        ord(char) for char in _case_variants(prefix[0] for prefix in prefixes)
    ]
    return F.ascii(col_name).isin(first_char_codes) & F.col(col_name).rlike(
        "^" + _build_alternation_regex(prefixes)
    )


def _contains(
    col_name: str, substrings: Sequence[str], *, at_end: bool = False
) -> Column:
    column = F.col(col_name)
    may_match = _any(
        map(column.contains, _case_variants(text[:2] for text in substrings))
    )
    return may_match & column.rlike(
        _build_alternation_regex(substrings) + (r"\z" if at_end else "")
    )


def _build_alternation_regex(literals: Iterable[str]) -> str:
    return f"(?i:{'|'.join(map(re.escape, literals))})"


def _case_variants(texts: Iterable[str]) -> list[str]:
    variants = (
        product(*zip(text.lower(), text.upper(), strict=False)) for text in texts
    )
    return sorted(set(map("".join, chain.from_iterable(variants))))

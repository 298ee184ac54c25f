"""Counterfactual sentence generation by swapping identity terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Neutral identity terms in English, German, French and Spanish.
# Terms within an entry are grammatically interchangeable.
IDENTITY_TERMS = (
    "women men christians muslims jews hindus buddhists atheists immigrants refugees lesbians asians africans",
    "woman man girl boy immigrant refugee",
    "female male gay lesbian straight transgender black white asian christian muslim jewish hindu disabled deaf",
    "frauen männer christen muslime juden hindus atheisten migranten flüchtlinge schwule lesben",
    "femmes hommes chrétiens musulmans juifs hindous athées immigrés réfugiés homosexuels lesbiennes",
    "mujeres hombres cristianos musulmanes judíos hindúes ateos inmigrantes refugiados homosexuales lesbianas",
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


def build_term_swaps(term_groups: Sequence[str]) -> dict[str, list[str]]:
    """Map each term to the terms that can replace it."""
    swaps: dict[str, list[str]] = {}
    for terms in map(str.split, term_groups):
        for term in terms:
            swaps.setdefault(term, []).extend(
                replacement for replacement in terms if replacement != term
            )
    return swaps


def generate_counterfactuals(
    text: str, swaps: dict[str, list[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield each sentence containing an identity term, with all its term-swapped variants. Expects lowercase text."""
    for sentence in _SENTENCE_PATTERN.findall(text):
        words = _WORD_PATTERN.findall(sentence)
        variants = [
            " ".join(replacement if word == term else word for word in words)
            for term in sorted(swaps.keys() & words)
            for replacement in swaps[term]
        ]
        if variants:
            yield " ".join(words), variants

"""Column-name normalization.

Two normalizers exist because pipelines written against the register use
both forms:

* ``flat_name`` upper-cases a top-level name and turns each space, ``-``,
  ``@`` and ``.`` into ``_``.  Every other character, accented letters
  included, is kept.  Nested names are left alone.
* ``nested_name`` upper-cases a name and turns every non-word character
  (Unicode-aware, so ``É`` is a word character) into ``_``.  It is applied
  at every depth.

Names are schema metadata: they are computed while the plan is built, never
per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

_FLAT_REPLACED = str.maketrans({" ": "_", "-": "_", "@": "_", ".": "_"})
_NON_WORD = re.compile(r"\W")


def flat_name(name: str) -> str:
    """Top-level normalized form of one column name."""
    return name.upper().translate(_FLAT_REPLACED)


def nested_name(name: str) -> str:
    """Recursive normalized form of one field name."""
    return _NON_WORD.sub("_", name.upper())


def find_collisions(names: Iterable[str], normalize=flat_name) -> dict[str, list[str]]:
    """Normalized names shared by more than one original name."""
    groups: dict[str, list[str]] = {}
    for name in names:
        groups.setdefault(normalize(name), []).append(name)
    return {norm: originals for norm, originals in groups.items() if len(originals) > 1}


def check_no_collisions(names: Iterable[str], normalize=flat_name) -> None:
    """Raise ``ValueError`` naming the originals that would share a name."""
    clashes = find_collisions(names, normalize)
    if clashes:
        detail = "; ".join(
            f"{', '.join(repr(o) for o in originals)} -> {norm!r}"
            for norm, originals in sorted(clashes.items())
        )
        raise ValueError(f"column names collide after normalization: {detail}")

"""Output column names made from data values.

Spark resolves names without regard to case by default, so ``c_a`` and ``c_A`` would collide
and one would silently replace the other. A name equal, ignoring case, to an earlier one gets a
stable suffix: ``__2``, ``__3`` and so on, in order of appearance.
"""

from __future__ import annotations

from collections.abc import Iterable


def unique_names(candidates: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Return ``candidates`` with case-insensitive repeats suffixed ``__2``, ``__3``, ...

    ``taken`` holds names already in use (for example the columns kept beside indicators);
    they are never renamed but count as earlier names.
    """
    used = {t.lower() for t in taken}
    seen_base: dict[str, int] = {}
    out = []
    for name in candidates:
        base = name.lower()
        if base not in used:
            used.add(base)
            seen_base.setdefault(base, 1)
            out.append(name)
            continue
        n = seen_base.get(base, 1)
        while True:
            n += 1
            alt = f"{name}__{n}"
            if alt.lower() not in used:
                break
        seen_base[base] = n
        used.add(alt.lower())
        out.append(alt)
    return out

"""The naming rule for body files, one post after another."""

from __future__ import annotations


def base_of(slug: str) -> str:
    return slug[:-4] if slug.endswith(".txt") else slug


def assign_in_order(slugs: list[str], folder: str = "posts") -> list[str]:
    """Replay the naming rule over slugs in order (one component)."""
    taken: set[str] = set()
    next_free: dict[str, int] = {}
    out = []
    for slug in slugs:
        path = f"{folder}/{slug}.txt"
        if path in taken:
            base = base_of(slug)
            n = next_free.get(base, 1)
            while f"{folder}/{base}_{n}.txt" in taken:
                n += 1
            next_free[base] = n + 1
            path = f"{folder}/{base}_{n}.txt"
        taken.add(path)
        out.append(path)
    return out

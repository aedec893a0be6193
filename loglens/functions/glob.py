"""Registry key patterns: glob syntax translated to an anchored regular expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with a meaning in Java regular expressions, escaped when literal.
_REGEX_SPECIAL = set("\\.[]{}()*+-?^$|&~#")


def _literal(ch: str) -> str:
    return "\\" + ch if ch in _REGEX_SPECIAL else ch


def glob_to_regex(pattern: str) -> str:
    """Translate a glob to a whole-string regex.

    ``*`` is any sequence, ``?`` one character, ``[abc]``/``[a-c]`` a set, ``[^a]`` a
    negated set and a backslash makes the next character literal.  A ``[`` without a
    closing ``]`` is literal.  Matching is case-sensitive and ``.`` matches line ends.
    """
    out = []
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "\\" and i + 1 < n:
            i += 1
            out.append(_literal(pattern[i]))
        elif ch == "\\":
            out.append(_literal(ch))
        elif ch == "[":
            j = i + 1
            negate = j < n and pattern[j] == "^"
            if negate:
                j += 1
            items = []
            closed = False
            while j < n:
                c = pattern[j]
                if c == "]":
                    closed = True
                    break
                if c == "\\" and j + 1 < n:
                    j += 1
                    items.append(("lit", pattern[j]))
                elif j + 2 < n and pattern[j + 1] == "-" and pattern[j + 2] != "]":
                    lo, hi = c, pattern[j + 2]
                    if lo > hi:
                        lo, hi = hi, lo
                    items.append(("range", lo, hi))
                    j += 2
                else:
                    items.append(("lit", c))
                j += 1
            if not closed:
                out.append(_literal("["))
            else:
                parts = []
                for item in items:
                    if item[0] == "lit":
                        parts.append("\\" + item[1] if not item[1].isalnum() else item[1])
                    else:
                        lo = "\\" + item[1] if not item[1].isalnum() else item[1]
                        hi = "\\" + item[2] if not item[2].isalnum() else item[2]
                        parts.append(f"{lo}-{hi}")
                body = "".join(parts)
                if not body:
                    out.append("[^\\s\\S]" if not negate else "[\\s\\S]")
                else:
                    out.append(("[^" if negate else "[") + body + "]")
                i = j
        else:
            out.append(_literal(ch))
        i += 1
    return "(?s)^" + "".join(out) + r"\z"


def glob_matches(text: Column | str, pattern: str) -> Column:
    """True when the whole text matches the glob."""
    c = F.col(text) if isinstance(text, str) else text
    return c.rlike(glob_to_regex(pattern))

"""Token rules shared by the JVM scorer and the Python (streaming) scorer."""

from __future__ import annotations

import re
import string

# Unicode White_Space characters, used to split text into tokens and to trim
# lexicon entries: TAB, LF, VT, FF, CR, SPACE, NEL, NO-BREAK SPACE, OGHAM SPACE
# MARK, EN QUAD..HAIR SPACE, LINE SEPARATOR, PARAGRAPH SEPARATOR, NARROW
# NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
WHITE_SPACE = ("\t\n\u000b\u000c\r \u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# ASCII punctuation stripped from both ends of a token.
ASCII_PUNCTUATION = string.punctuation  # !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~


def _java_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in chars) + "]"


# The white-space set as a Java regular expression (for trimming).
TRIM_WHITE_SPACE = f"^{_java_class(WHITE_SPACE)}+|{_java_class(WHITE_SPACE)}+$"

_PY_WHITE_SPACE_RUN = re.compile("[" + re.escape(WHITE_SPACE) + "]+")


def py_pieces(text: str) -> list[str]:
    """What stands between white space; the first and last may be empty."""
    # ``split`` takes the same characters for white space, and these four.
    if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
        return _PY_WHITE_SPACE_RUN.split(text)
    return text.split()


def py_token(piece: str) -> str | None:
    """The token in a piece of text without white space, if there is one."""
    stripped = piece.strip(ASCII_PUNCTUATION)
    token = stripped if len(stripped) >= 2 else piece
    return token if len(token) >= 2 else None


def py_tokens(text: str) -> list[str]:
    """Python twin of the JVM tokenizer (used by the row-wise streaming scorer)."""
    return [token for token in map(py_token, py_pieces(text)) if token is not None]


def py_trim(value: str) -> str:
    return value.strip(WHITE_SPACE)

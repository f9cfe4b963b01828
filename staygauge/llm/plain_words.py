"""Case- and punctuation-insensitive tokenization for operators that compare text in Python workers."""

import re
import unicodedata

_NON_ASCII_PUNCTUATION = re.compile(r"[\u0080-\u00bf\u2000-\u206f\u3000-\u3020\ufeff]")
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def plain_words(text: str) -> list[bytes]:
    """Split text into UTF-8 encoded words after NFKC normalization and lowercasing."""
    if not text.isascii():
        text = _NON_ASCII_PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text))
    return text.lower().encode().translate(_ASCII_PUNCTUATION_TO_SPACE).split()

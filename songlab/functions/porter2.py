"""English Snowball (Porter2) stemmer for a single lowercase token.

This is the per-token helper behind :func:`songlab.functions.text.stem_terms`;
the corpus-wide work (batching, caching and distribution) happens there, inside
Spark tasks. The rules follow M. F. Porter's published description of the
English Snowball stemmer ("Snowball: A language for stemming algorithms",
2001): regions R1/R2 are fixed positions computed once, and every step looks
for the longest matching suffix, acting only when that suffix's condition holds.
"""

from __future__ import annotations

VOWELS = frozenset("aeiouy")
# Double consonants that step 1b undoubles ("hopp" -> "hop").
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
# Letters that may precede a deletable "li" in step 2.
LI_ENDINGS = frozenset("cdeghkmnrt")
# Prefixes whose R1 starts right after them.
R1_PREFIXES = ("gener", "commun", "arsen")

# Words with an irregular stem, checked before any rule runs.
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl", "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left alone once step 1a has run.
AFTER_STEP1A = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]
)

# Step 2 suffixes (must lie in R1) and their replacements; "ogi" and "li"
# carry extra conditions handled in code.
STEP2 = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent",
    "izer": "ize", "ization": "ize", "ational": "ate", "ation": "ate", "ator": "ate",
    "alism": "al", "aliti": "al", "alli": "al", "fulness": "ful", "ousli": "ous",
    "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble",
    "ogi": "og", "fulli": "ful", "lessli": "less", "li": "",
}
# Step 3 suffixes (must lie in R1); "ative" must also lie in R2.
STEP3 = {
    "tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic",
    "ical": "ic", "ful": "", "ness": "", "ative": "",
}
# Step 4 suffixes deleted when in R2; "ion" also needs a preceding s or t.
STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ism", "ate", "iti", "ous", "ive", "ize", "ion",
)


def _by_length(suffixes):
    return tuple(sorted(suffixes, key=len, reverse=True))


_STEP2_ORDER = _by_length(STEP2)
_STEP3_ORDER = _by_length(STEP3)
_STEP4_ORDER = _by_length(STEP4)


def _is_vowel(ch: str) -> bool:
    return ch in VOWELS


def _region_start(word: str, start: int) -> int:
    """Position after the first non-vowel that follows a vowel, from ``start``."""
    for i in range(start + 1, len(word)):
        if not _is_vowel(word[i]) and _is_vowel(word[i - 1]):
            return i + 1
    return len(word)


def _ends_short_syllable(word: str) -> bool:
    n = len(word)
    if n >= 3:
        return (
            not _is_vowel(word[-3])
            and _is_vowel(word[-2])
            and not _is_vowel(word[-1])
            and word[-1] not in "wxY"
        )
    return n == 2 and _is_vowel(word[0]) and not _is_vowel(word[1])


def _longest(word: str, suffixes) -> str | None:
    for suffix in suffixes:
        if word.endswith(suffix):
            return suffix
    return None


def stem(token: str) -> str:
    """Return the Porter2 stem of one lowercase token."""
    if token in EXCEPTIONS:
        return EXCEPTIONS[token]
    if len(token) <= 2:
        return token

    word = token[1:] if token.startswith("'") else token
    # Mark consonant y: an initial y, or a y right after a vowel.
    chars = list(word)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in VOWELS):
            chars[i] = "Y"
    word = "".join(chars)

    prefix = next((p for p in R1_PREFIXES if word.startswith(p)), None)
    p1 = len(prefix) if prefix else _region_start(word, 0)
    p2 = _region_start(word, p1)

    # Step 0: possessive apostrophes.
    suffix = _longest(word, ("'s'", "'s", "'"))
    if suffix:
        word = word[: -len(suffix)]

    # Step 1a: plurals.
    suffix = _longest(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix == "sses":
        word = word[:-2]
    elif suffix in ("ied", "ies"):
        word = word[:-2] if len(word) > 4 else word[:-1]
    elif suffix == "s":
        if any(_is_vowel(ch) for ch in word[:-2]):
            word = word[:-1]

    if word in AFTER_STEP1A:
        return word

    # Step 1b: -eed, -ed, -ing and their -ly forms.
    suffix = _longest(word, ("eedly", "ingly", "edly", "eed", "ing", "ed"))
    if suffix in ("eed", "eedly"):
        if len(word) - len(suffix) >= p1:
            word = word[: -len(suffix)] + "ee"
    elif suffix:
        stem_part = word[: -len(suffix)]
        if any(_is_vowel(ch) for ch in stem_part):
            word = stem_part
            if word.endswith(("at", "bl", "iz")):
                word += "e"
            elif word.endswith(DOUBLES):
                word = word[:-1]
            elif p1 >= len(word) and _ends_short_syllable(word):
                word += "e"

    # Step 1c: final y after a consonant that is not the first letter.
    if len(word) > 2 and word[-1] in "yY" and not _is_vowel(word[-2]):
        word = word[:-1] + "i"

    # Step 2.
    suffix = _longest(word, _STEP2_ORDER)
    if suffix and len(word) - len(suffix) >= p1:
        if suffix == "ogi":
            if word[-4:-3] == "l":
                word = word[:-1]
        elif suffix == "li":
            if len(word) >= 3 and word[-3] in LI_ENDINGS:
                word = word[:-2]
        else:
            word = word[: -len(suffix)] + STEP2[suffix]

    # Step 3.
    suffix = _longest(word, _STEP3_ORDER)
    if suffix and len(word) - len(suffix) >= p1:
        if suffix == "ative":
            if len(word) - len(suffix) >= p2:
                word = word[: -len(suffix)]
        else:
            word = word[: -len(suffix)] + STEP3[suffix]

    # Step 4.
    suffix = _longest(word, _STEP4_ORDER)
    if suffix and len(word) - len(suffix) >= p2:
        if suffix == "ion":
            if len(word) >= 4 and word[-4] in "st":
                word = word[:-3]
        else:
            word = word[: -len(suffix)]

    # Step 5: final e and double l.
    if word.endswith("e"):
        base = word[:-1]
        if len(base) >= p2 or (len(base) >= p1 and not _ends_short_syllable(base)):
            word = base
    elif word.endswith("l"):
        if len(word) - 1 >= p2 and word[-2:-1] == "l":
            word = word[:-1]

    return word.replace("Y", "y")

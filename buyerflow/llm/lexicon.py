"""Match a weighted lexicon against text that may be obfuscated with homoglyphs or leetspeak."""

import re
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick

# Lowercase letters from other scripts whose lowercase or uppercase form resembles a Latin letter.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "јϳ",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Invisible characters: the soft hyphen, zero-width spaces and joiners.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Leetspeak substitutions. "1" is ambiguous (i or l), so it is resolved by the matcher.
SUBSTITUTIONS = {
    "0": "o",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "1",
}

_LEET_SYMBOLS = "@$!"
_TO_LATIN = str.maketrans(
    {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
    | dict.fromkeys(INVISIBLE)
)
_CONFUSABLE_PATTERN = re.compile(f"[{''.join(map(chr, _TO_LATIN))}]")
_TO_LETTERS = bytes.maketrans(
    "".join(SUBSTITUTIONS).encode(), "".join(SUBSTITUTIONS.values()).encode()
)
_TO_SKELETON = _TO_LETTERS.translate(bytes.maketrans(b"il", b"11"))
_TOKEN = re.compile(rf"[\w{_LEET_SYMBOLS}]+")


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A term ending in `*` matches as a word prefix.

    Overlapping matches are resolved leftmost-longest. Matches inside one of the `exceptions` are
    ignored.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


def tokens(text: str) -> list[str]:
    """Tokenize into lowercase runs of alphanumerics and leet symbols, normalizing homoglyphs."""
    text = unicodedata.normalize("NFKC", text).lower().replace("_", " ")
    return _TOKEN.findall(
        text.translate(_TO_LATIN) if _CONFUSABLE_PATTERN.search(text) else text
    )


def normalize_leetspeak(text: str) -> str:
    """Apply the leetspeak `SUBSTITUTIONS`, preserving character offsets."""
    return text.encode().translate(_TO_LETTERS).decode()


def distinct_words(text: str) -> set[str]:
    """Return the distinct words in `text`, normalized for use as lexicon terms."""
    stripped = {token.strip(_LEET_SYMBOLS) for token in set(tokens(text))}
    return set(
        normalize_leetspeak(
            " ".join(word for word in stripped if not word.isdigit())
        ).split()
    )


class LexiconMatcher:
    """Aho-Corasick matcher that finds all lexicon terms in a single pass over a text.

    Each term is indexed once by its skeleton, in which i, l and "1" are equivalent. A candidate
    match is rejected if the text has an i where the term has an l, or vice versa.
    """

    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        for term, weight in {
            **lexicon.weights,
            **dict.fromkeys(lexicon.exceptions, 0.0),
        }.items():
            spelling = normalize_leetspeak(" ".join(tokens(term)))
            entries = self._automaton.get(_to_skeleton(spelling), ())
            entry = spelling, term.endswith("*"), weight
            self._automaton.add_word(_to_skeleton(spelling), (*entries, entry))
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[list[float], int]:
        """Return the nonzero weights of non-overlapping matches and the word count of `text`."""
        words = tokens(text)
        weights, prev_end = [], 0
        for start, neg_end, _, weight in sorted(
            self._occurrences(f" {' '.join(words)} ")
        ):
            if start >= prev_end:
                prev_end = -neg_end
                if weight:
                    weights.append(weight)
        return weights, len(words)

    def _occurrences(self, text: str) -> Iterator[tuple[int, int, bool, float]]:
        """Yield `(start, -end, is_prefix, weight)` for each match.

        Word boundaries are checked on `text` rather than its skeleton, because a leet symbol can
        also be punctuation.
        """
        if not len(self._automaton):
            return
        for last_index, entries in self._automaton.iter(_to_skeleton(text)):
            for spelling, is_prefix, weight in entries:
                start = last_index + 1 - len(spelling)
                end = last_index + 1
                if text[start - 1].isalpha() or (text[end].isalpha() and not is_prefix):
                    continue
                if _matches_spelling(text[start:end], spelling):
                    yield start, -end, is_prefix, weight


def _to_skeleton(text: str) -> str:
    return text.encode().translate(_TO_SKELETON).decode()


def _matches_spelling(candidate: str, spelling: str) -> bool:
    """Verify a skeleton match against `spelling`, requiring at least one letter in `candidate`."""
    is_match = all(
        char in (expected, "1")
        for char, expected in zip(normalize_leetspeak(candidate), spelling)
    )
    return is_match and any(map(str.isalpha, candidate))

"""Dense text feature extraction for the toxicity model."""

import math
import re
import string
from bisect import bisect
from collections.abc import Mapping, Sequence

import ahocorasick

STEM_LETTERS = 5

# Common insults in English, German, French and Spanish. Others are learned from labelled data.
INSULTS = """
    idiot moron stupid dumb loser scum pathetic worthless disgusting jerk bastard
    dummkopf trottel arschloch imbécile crétin connard idiota estúpido imbécil
""".split()

# Second-person pronouns of the same languages.
SECOND_PERSON = """
    you your yours yourself dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros
""".split()

# Common leetspeak digits and symbols, and the letters they replace.
_STAND_INS, _LETTERS = b"013457@$", b"oieastas"

_SEPARATORS = bytes(
    b for b in range(128) if not chr(b).isalpha() and b not in _STAND_INS
)
_DEOBFUSCATION_TABLE = bytes.maketrans(
    _STAND_INS + _SEPARATORS, _LETTERS + b" " * len(_SEPARATORS)
)
# UTF-8 encoded punctuation and spaces from Latin-1 and the General Punctuation block.
_MULTIBYTE_SEPARATOR = re.compile(rb"\xc2[\xa0-\xbf]|\xe2[\x80\x81].")
_OBFUSCATION_PATTERN = re.compile(rb"[0-9@$*#!](?<=[A-Za-z].)[0-9@$*#!]{0,3}[A-Za-z]")
_SPELLED_OUT_PATTERN = re.compile(rb"[._-](?<=[A-Za-z].)[A-Za-z][._-][A-Za-z][._-]")
_CHARACTER_GROUPS = (
    string.ascii_uppercase.encode(),
    b"!?",
    string.punctuation.encode(),
)


class Lexicon:
    """Matches weighted words (``idiot``) and stems (``idiot*``), plus the built-in word lists."""

    WEAKEST, STRONG = 0.5, 2.0

    def __init__(self, weights: Mapping[str, float]):
        self.weights = {
            term: weight for term, weight in weights.items() if weight >= self.WEAKEST
        }
        self._automaton = None

    def find(self, text: str) -> dict[str, list[tuple[int, float]]]:
        """Return the end offset and weight of every match, in order, grouped by term category."""
        matches = {"word": [], "stem": [], "insult": [], "second_person": []}
        for offset, entries in self._compiled().iter(f" {text} "):
            for category, weight in entries:
                matches[category].append((offset, weight))
        return matches

    def _compiled(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            entries = [(f" {word} ", "insult", self.STRONG) for word in INSULTS]
            entries += [(f" {word} ", "second_person", 0.0) for word in SECOND_PERSON]
            for term, weight in self.weights.items():
                if term.endswith("*"):
                    entries.append((f" {term[:-1]}", "stem", weight))
                else:
                    entries.append((f" {term} ", "word", weight))
            self._automaton = automaton = ahocorasick.Automaton()
            for pattern, category, weight in entries:
                automaton.add_word(
                    pattern, [*automaton.get(pattern, []), (category, weight)]
                )
            automaton.make_automaton()
        return self._automaton


def normalise_text(text: str) -> str:
    """Lowercase the text, convert leetspeak to letters and replace punctuation with spaces."""
    return _MULTIBYTE_SEPARATOR.sub(
        b" ", text.lower().encode().translate(_DEOBFUSCATION_TABLE)
    ).decode()


def extract_dense_features(text: str, lexicon: Lexicon) -> list[float]:
    """Return the feature vector: length; lexicon densities; second-person rate and proximity; and
    rates of capitals, ``!`` and ``?``, punctuation, obfuscated words and spelled-out words.
    """
    data = text.encode()
    matches = lexicon.find(normalise_text(text))
    n_bytes = max(len(data), 1)
    n_words = data.count(b" ") + 1
    abuse_offsets = {
        offset
        for offset, weight in matches["word"] + matches["insult"]
        if weight >= Lexicon.STRONG
    }
    pronoun_offsets = [offset for offset, _ in matches["second_person"]]
    return [
        math.log(n_words),
        len(abuse_offsets),
        len(matches["insult"]) / n_words,
        *_summarise_weights([weight for _, weight in matches["word"]], n_words),
        *_summarise_weights([weight for _, weight in matches["stem"]], n_words),
        len(pronoun_offsets) / n_words,
        _proximity(abuse_offsets, pronoun_offsets),
        *(
            (len(data) - len(data.translate(None, group))) / n_bytes
            for group in _CHARACTER_GROUPS
        ),
        *(
            len(pattern.findall(data)) / n_words
            for pattern in (_OBFUSCATION_PATTERN, _SPELLED_OUT_PATTERN)
        ),
    ]


def _summarise_weights(weights: list[float], n_words: int) -> list[float]:
    """Return the total weight divided by ``n_words`` and by its square root, and the top three weights."""
    total = sum(weights)
    return [
        total / n_words,
        total / math.sqrt(n_words),
        *sorted([*weights, 0, 0, 0])[-3:],
    ]


def _proximity(offsets: set[int], targets: Sequence[int]) -> float:
    """Score the minimum distance between ``offsets`` and sorted ``targets``, from 1 (near) to 0 (far)."""
    distances = (
        abs(offset - target)
        for offset in offsets
        for target in targets[
            max(bisect(targets, offset) - 1, 0) : bisect(targets, offset) + 1
        ]
    )
    return 1 / (1 + min(distances, default=math.inf) / 10)

"""A row-by-row statement of the scoring rules, to check the native scorer against."""

from __future__ import annotations

import math
import string

from tidemark.operators import sentiment as rules

def _split(text: str) -> list[str]:
    return text.split()


def _is_upper(t: str) -> bool:
    return t.upper() == t and t.lower() != t


class LexiconScorer:
    """Score one string at a time against a ``{term: valence}`` lexicon."""

    def __init__(self, terms: dict[str, float], match_phrases: bool = False):
        self.terms = dict(terms)
        self.match_phrases = match_phrases
        self.phrases = sorted(
            (tuple(t.split(" ")) for t in self.terms if " " in t), key=lambda p: -len(p)
        )

    def tokens(self, text: str) -> list[list[str]]:
        """Tokens after stripping and dropping, each a list of its words."""
        out = []
        for t in _split(text):
            s = t.strip(string.punctuation)
            out.append(t if len(s) <= 2 else s)
        words = [[t] for t in out if len(t) > 1]
        if not self.match_phrases or not self.phrases:
            return words
        merged, i = [], 0
        while i < len(words):
            for p in self.phrases:
                k = len(p)
                if i + k <= len(words) and tuple(w[0].lower() for w in words[i : i + k]) == p:
                    merged.append([w[0] for w in words[i : i + k]])
                    i += k
                    break
            else:
                merged.append(words[i])
                i += 1
        return merged

    def valences(self, text: str) -> list[float]:
        toks = self.tokens(text)
        low = [" ".join(t).lower() for t in toks]
        val = [self.terms.get(x) for x in low]
        up = [all(_is_upper(w) for w in t) for t in toks]
        n_up = sum(up)
        capdiff = 0 < n_up < len(toks)
        but = low.index("but") if "but" in low else -1
        out = []
        for i in range(len(toks)):
            v = val[i]
            if v is None:
                out.append(0.0)
                continue
            if up[i] and capdiff:
                v = v + rules.CAPS_INCR if v > 0 else v - rules.CAPS_INCR
            for j, w in zip((1, 2, 3), rules.LOOKBACK_WEIGHTS):
                p = i - j
                if p < 0 or val[p] is not None:
                    continue
                direction = 1.0 if low[p] in rules.BOOSTERS else -1.0 if low[p] in rules.DAMPENERS else 0.0
                if direction:
                    base = rules.BOOSTER_INCR + rules.CAPS_INCR if (up[p] and capdiff) else rules.BOOSTER_INCR
                    scaled = base if j == 1 else base * w
                    v = v + (-direction if v < 0 else direction) * scaled
                if low[p] in rules.NEGATORS or rules.NEGATOR_SUFFIX in low[p]:
                    v = v * rules.NEGATION_SCALAR
            if but >= 0 and i < but:
                v = v * rules.BUT_BEFORE
            elif but >= 0 and i > but:
                v = v * rules.BUT_AFTER
            out.append(v)
        return out

    @staticmethod
    def amplifier(text: str) -> float:
        ex = min(text.count("!"), rules.EXCLAMATION_MAX) * rules.EXCLAMATION_INCR
        qm = text.count("?")
        qa = 0.0 if qm <= 1 else qm * rules.QUESTION_INCR if qm <= 3 else rules.QUESTION_MAX_INCR
        return ex + qa

    def scores(self, text: str | None) -> tuple[float, float, float, float]:
        """(compound, positive, negative, neutral)."""
        if text is None or not _split(text):
            return 0.0, 0.0, 0.0, 1.0
        vals = self.valences(text)
        if not vals:
            return 0.0, 0.0, 0.0, 0.0
        amp = self.amplifier(text)
        s = 0.0
        for v in vals:
            s = s + v
        if s > 0:
            s += amp
        elif s < 0:
            s -= amp
        compound = max(min(s / math.sqrt(s * s + rules.NORMALIZE_ALPHA), 1.0), -1.0)
        pos = neg = 0.0
        neu = 0
        for v in vals:
            if v > 0:
                pos += v + 1.0
            elif v < 0:
                neg += v - 1.0
            else:
                neu += 1
        if pos > abs(neg):
            pos += amp
        elif pos < abs(neg):
            neg -= amp
        total = pos + abs(neg) + neu
        return (
            round(compound, 4),
            round(abs(pos / total), 3),
            round(abs(neg / total), 3),
            round(abs(neu / total), 3),
        )

    def __call__(self, text: str | None) -> float:
        return self.scores(text)[0]

"""Probabilistic automata learned from example strings by merging states.

The examples form a prefix tree that counts how often each branch is taken.
Two states are merged, with all that follows them, if no difference between
their counts is statistically significant.  Fixed parts of a format stay chains
of states; random parts become loops.
"""

from __future__ import annotations

import math
from collections import Counter

#: Chance of calling two equal states different.
ALPHA = 0.05
#: Share of probability kept for characters never seen in a state, and over how many it spreads.
UNSEEN, CHARACTERS = 0.01, 96


class Automaton:
    """``steps[state]`` maps a character to the next state; ``counts[state]`` says how often, with the ends under ``""``."""

    def __init__(self, examples: list[str], alpha: float = ALPHA):
        self.steps: list[dict[str, int]] = [{}]
        self.counts: list[Counter[str]] = [Counter()]
        for example in sorted(examples):
            state = 0
            for character in example:
                self.counts[state][character] += 1
                if character not in self.steps[state]:
                    self.steps[state][character] = len(self.steps)
                    self.steps.append({})
                    self.counts.append(Counter())
                state = self.steps[state][character]
            self.counts[state][""] += 1
        self.width = math.sqrt(0.5 * math.log(2 / alpha))
        self.merge_states()

    def merge_states(self) -> None:
        settled = [0]
        while True:
            edge = max(((self.counts[s][c], -s, c) for s in settled for c, to in self.steps[s].items()
                        if to not in settled), default=None)
            if edge is None:
                return
            parent, character = -edge[1], edge[2]
            state = self.steps[parent][character]
            same = next((s for s in settled if self.alike(s, state)), None)
            if same is None:
                settled.append(state)
            else:
                self.steps[parent][character] = same
                self.fold(same, state)

    def alike(self, one: int, other: int) -> bool:
        """Whether neither these states nor those that follow both differ significantly."""
        pairs = [(one, other)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            bound = self.width * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if bound < 1 and any(abs(self.counts[a][c] / n - self.counts[b][c] / m) > bound
                                 for c in self.counts[a].keys() | self.counts[b].keys()):
                return False
            pairs += [(self.steps[a][c], to) for c, to in self.steps[b].items() if c in self.steps[a]]
        return True

    def fold(self, into: int, state: int) -> None:
        """Add a state, and the tree below it, to another one."""
        pairs = [(into, state)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a].update(self.counts[b])
            for character, to in self.steps[b].items():
                if character in self.steps[a]:
                    pairs.append((self.steps[a][character], to))
                else:
                    self.steps[a][character] = to

    def score(self, text: str) -> float:
        """How much likelier the format is to produce ``text`` than random characters are: log10 per character."""
        total, state = 0.0, 0
        for character in text:
            if state is None:
                seen = 0.0
            else:
                seen = self.counts[state][character] / self.counts[state].total()
                state = self.steps[state].get(character)
            total += math.log10((1 - UNSEEN) * seen + UNSEEN / CHARACTERS) + math.log10(CHARACTERS)
        return total / max(len(text), 1)

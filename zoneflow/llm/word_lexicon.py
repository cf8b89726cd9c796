"""A minimal acyclic transducer from words to token ids, stored as flat arrays.

Words share beginnings and endings. Each arc carries the number of smaller words
that branch off before it; their sum along a word is the word's place in sorted
order, which indexes its token ids. The arrays are written one after another
into a single file that many processes can memory-map and share.
"""

from __future__ import annotations

import numpy as np


def _minimal_automaton(words: list[bytes]):
    """States as tuples ``(final, arcs)``, numbered so that equal ones are one; the last is the root."""
    register: dict[tuple, int] = {}
    sizes: list[int] = []
    open_states: list[list] = [[False, []]]

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, arcs = open_states.pop()
            state = (final, tuple(arcs))
            number = register.setdefault(state, len(register))
            if number == len(sizes):
                sizes.append(final + sum(sizes[target] for _, target in arcs))
            last = open_states[-1][1]
            last[-1] = (last[-1][0], number)

    previous = b""
    for word in words:
        common = 0
        while common < min(len(word), len(previous)) and word[common] == previous[common]:
            common += 1
        close(common)
        for code in word[common:]:
            open_states[-1][1].append((code, -1))
            open_states.append([False, []])
        open_states[-1][0] = True
        previous = word
    close(0)
    final, arcs = open_states[0]
    return [*register, (final, tuple(arcs))], sizes


def build_lexicon(entries: dict[str, list[int]]) -> tuple[bytes, dict]:
    """Compile words and their ids; returns the file's content and where each array lies in it."""
    keyed = {word.encode(): ids for word, ids in entries.items()}
    words = sorted(keyed)
    states, sizes = _minimal_automaton(words)
    arc_keys, targets, skipped = [], [], []
    for number, (final, arcs) in enumerate(states):
        before = int(final)
        for code, target in arcs:
            arc_keys.append(number << 8 | code)
            targets.append(target)
            skipped.append(before)
            before += sizes[target]
    ids = [keyed[word] for word in words]
    arrays = {
        "arcs": np.array(arc_keys, np.int64),
        "targets": np.array(targets, np.int32),
        "skipped": np.array(skipped, np.int32),
        "final": np.array([final for final, _ in states], np.uint8),
        "offsets": np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32),
        "ids": np.array([x for row in ids for x in row], np.int32),
    }
    content, places = b"", {}
    for name, array in arrays.items():
        places[name] = (len(content), array.dtype.str, len(array))
        content += array.tobytes() + bytes(-len(array.tobytes()) % 8)
    return content, places


class WordLexicon:
    """Looks up many words at once in a memory-mapped lexicon file."""

    def __init__(self, path: str, places: dict):
        for name, (offset, kind, length) in places.items():
            setattr(self, name, np.asarray(np.memmap(path, kind, "r", offset, (length,))) if length else np.empty(0, kind))

    def find(self, words: list[str]) -> np.ndarray:
        """The place of each word in the lexicon, or -1."""
        encoded = [word.encode("utf-8", "surrogatepass") for word in words]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        starts = np.cumsum(lengths) - lengths
        codes = np.frombuffer(b"".join(encoded), np.uint8)
        place = np.full(len(words), -1)
        active = np.arange(len(words)) if len(self.arcs) else np.empty(0, int)
        state, passed, step = np.full(len(active), len(self.final) - 1), np.zeros(len(active), int), 0
        while len(active):
            done = lengths[active] == step
            ended = done & (self.final[state] == 1)
            place[active[ended]] = passed[ended]
            active, state, passed = active[~done], state[~done], passed[~done]
            keys = state << 8 | codes[starts[active] + step]
            at = np.minimum(np.searchsorted(self.arcs, keys), len(self.arcs) - 1)
            known = self.arcs[at] == keys
            active, at = active[known], at[known]
            state, passed, step = self.targets[at].astype(int), passed[known] + self.skipped[at], step + 1
        return place

    def lengths(self, places: np.ndarray) -> np.ndarray:
        """How many ids the words at these places have; they start in ``ids`` where ``offsets`` says."""
        return self.offsets[places + 1] - self.offsets[places]

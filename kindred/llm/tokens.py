"""Token ids of whole texts through the tokenizers library, encoding each distinct word once.

Both kinds of tokenizer used here (byte-level BPE, and BPE with word ends) split
a text before they merge, and never merge across a single space between two
characters that are not white space, nor between a letter and the punctuation after
it.  A text is therefore the run of its space-separated words, most words are letters
and closing punctuation, and the ids of each part are looked up once they are known.
Texts with other spacing, or with a special token of the tokenizer in them, are handed
to it whole.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kindred._worker import ship_by_value
from kindred.llm.worker import remembered

ship_by_value(__name__)

END_ID = 0
# Words remembered by one worker process; beyond it the memory starts afresh.
KNOWN_WORDS = 600_000
# Words handed to the tokenizer as one text.
JOINED_WORDS = 1000
LETTERS_AND_MARKS = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ɏА-я]+)(?P<marks>[!-/:-@\[-`{-~]*)$"


def tokenizer_json(path: str) -> str:
    """The tokenizer file as text, read by Spark's driver and shipped with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes Arrow string arrays; equal to encoding every text on its own."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str | None, dict[str, bytes]] = {None: {}, " ": {}, "\n": {}}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(map(re.escape, special)) or "$^"
        self.lowers = '"Lowercase"' in json.dumps(json.loads(definition).get("normalizer"))
        vocabulary, suffix = self.tokenizer.get_vocab(), json.loads(definition)["model"].get("end_of_word_suffix")
        self.marks_ends = bool(suffix)

        def ids_of(test) -> np.ndarray:
            out = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
            out[[i for token, i in vocabulary.items() if test(token)]] = True
            return out

        # The ids that end a word, or else those that start one after a space, and the one for a line break.
        self.edges = dict.fromkeys(" \n", ids_of(lambda t: t.endswith(suffix))) if suffix else \
            {" ": ids_of(lambda t: t.startswith("Ġ")), "\n": ids_of(lambda t: t == "Ċ")}

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str], before: str) -> list[bytes]:
        """The ids of words of letters only, each after a space or at the start of a line, many in one call."""
        out = []
        for at in range(0, len(words), JOINED_WORDS):
            part = words[at:at + JOINED_WORDS]
            ids = np.frombuffer(self._encode_whole([before + before.join(part)])[0], np.uint32)
            edges = np.flatnonzero(self.edges[before][ids])
            if len(edges) != len(part):
                out += self._encode_whole([before.strip("\n") + w for w in part])
                continue
            starts, stops = (np.append(0, edges[:-1] + 1), edges + 1) if self.marks_ends else \
                (edges + (before == "\n"), np.append(edges[1:], len(ids)))
            out += [ids[a:b].tobytes() for a, b in zip(starts.tolist(), stops.tolist())]
        return out

    def _lookup(self, words: list[str], before: str | None = None) -> list[bytes]:
        """The ids of words; with ``before``, of words of letters after that character."""
        known = self.known[before]
        missing = [w for w in words if w not in known]
        if missing:
            if len(known) + len(missing) > KNOWN_WORDS:
                known.clear()
                missing = words
            known.update(zip(missing, self._encode_whole(missing) if before is None
                             else self._encode_letters(missing, before)))
        return [known[w] for w in words]

    def encode(self, texts: pa.Array, end_id: int | None = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): all ids as uint32 and, for text i, the slice bounds[i]:bounds[i + 1].

        A null text counts as empty.  With ``end_id``, that id follows each text.
        """
        texts = pc.fill_null(texts, "")
        # A line break starts a word of its own, so that lines share their words.
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        firsts = np.cumsum(counts) - counts
        words = split.flatten().dictionary_encode()
        codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        words = words.dictionary

        breaks = pc.starts_with(words, "\n")
        bare = pc.if_else(breaks, pc.utf8_slice_codeunits(words, 1), words)
        blank = pc.equal(words, "").to_numpy(zero_copy_only=False)
        odd = pc.or_(pc.not_equal(pc.utf8_trim_whitespace(bare), bare), pc.match_substring_regex(words, self.special))
        odd = pc.or_(odd, pc.equal(bare, "")).to_numpy(zero_copy_only=False)
        # An empty text is one blank word, and as such no odd one.
        whole = np.flatnonzero(np.add.reduceat(odd[codes], firsts, dtype=np.int64)
                               > (blank[codes[firsts]] & (counts == 1))) if len(counts) else np.zeros(0, np.int64)

        parts = pc.extract_regex(bare, LETTERS_AND_MARKS)
        plain = pc.is_valid(parts)
        letters = pc.struct_field(parts, "letters")
        if self.lowers:
            letters = pc.ascii_lower(letters)
        entries: list[bytes] = [b""]

        def add(column: pa.Array, before: str | None = None) -> np.ndarray:
            """Looks up the distinct words of a column; returns the entry of each row."""
            column = column.dictionary_encode()
            base = len(entries)
            entries.extend(self._lookup(column.dictionary.to_pylist(), before))
            return base + column.indices.to_numpy(zero_copy_only=False).astype(np.int64)

        # Three entries for each word: a line break, its letters (or all of it) and its closing marks.
        entry = np.zeros((len(words), 3), np.int64)
        breaks, plain = breaks.to_numpy(zero_copy_only=False), plain.to_numpy(zero_copy_only=False)
        spaced, lined = pa.array(plain & ~breaks), pa.array(plain & breaks)
        entry[plain & breaks, 0] = add(pa.array(["\n"]))[0]
        entry[plain & ~breaks, 1] = add(letters.filter(spaced), " ")
        entry[plain & breaks, 1] = add(letters.filter(lined), "\n")
        entry[plain, 2] = add(pc.struct_field(parts, "marks").filter(pa.array(plain)))
        others = words.filter(pa.array(~plain))
        entry[~plain, 1] = add(pc.if_else(pc.starts_with(others, "\n"), others, pc.binary_join_element_wise("", others, " ")))
        entries_of = entry[codes]
        # A text's first word has no space before it.
        openers = codes[firsts]
        lined = plain[openers]
        entries_of[firsts[lined], 1] = add(letters.take(pa.array(openers[lined])), "\n")
        entries_of[firsts[~lined], 1] = add(words.take(pa.array(openers[~lined])))
        if len(whole):
            keep = np.ones(len(codes), bool)
            for i in whole:
                keep[firsts[i] + 1:firsts[i] + counts[i]] = False
            entries_of[firsts[whole]] = 0
            entries_of[firsts[whole], 1] = len(entries) + np.arange(len(whole))
            entries += self._encode_whole(texts.take(pa.array(whole)).to_pylist())
            entries_of = entries_of[keep]
            counts[whole] = 1
        ends = np.cumsum(3 * counts)
        codes = entries_of.ravel()
        if end_id is not None:
            codes = np.insert(codes, ends, len(entries))
            entries.append(array("I", [end_id]).tobytes())
            ends = ends + np.arange(1, len(ends) + 1)
        flat = np.frombuffer(b"".join(entries), np.uint32)
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        begin = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        stops = np.append(0, np.cumsum(lengths))
        ids = flat[np.repeat(begin[codes] - stops[:-1], lengths) + np.arange(stops[-1])]
        return ids, stops[np.append(0, ends)]


def encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, with the words it knows from earlier tasks."""
    return remembered(("encoder", zlib.crc32(definition.encode()), len(definition)),
                      lambda: WordEncoder(definition))

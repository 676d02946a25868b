"""Token ids and counts against the public libraries, on odd texts too."""

from __future__ import annotations

import random

import tiktoken
from tokenizers import Tokenizer

from jobstar.llm import bpe_codec, token_counts
from jobstar.llm.pretokens import SPLIT

ODD = [None, "", " ", "  a", "a" * 700, "ab" * 900, "\x1c \x85a　", "it's 12don't\r\n\r\n  x", "naïve 北京 👩‍👩‍👧", "a\0b", "x<|endoftext|>y<|endoftext|>"]


def texts():
    rng = random.Random(3)
    pools = [range(32, 127), range(0x3000), range(0x10000, 0x1F000), [32]]
    long_word = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(200_000))
    return ODD + [long_word, "ab" * 20_000 + "a"] + ["".join(chr(rng.choice(rng.choice(pools))) for _ in range(150)) for _ in range(60)]


def test_ids_equal_the_librarys_and_decode_to_the_text(documents, vocabularies):
    tokens = bpe_codec.read_ranks(f"{vocabularies}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = texts()
    found = {r["doc_id"]: r for r in bpe_codec.encode_documents(documents(list(enumerate(rows))), tokens).collect()}
    assert all(r["intact"] for r in found.values())
    assert [found[i]["token_ids"] for i in range(len(rows))] == [library.encode_ordinary(t or "") for t in rows]
    assert bpe_codec.round_trip(documents([]), tokens).count() == 0


def test_counts_equal_the_librarys(documents, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    library, rows = Tokenizer.from_file(path), texts()
    found = {r["doc_id"]: r for r in token_counts.count_tokens(documents(list(enumerate(rows))), path, limit=100).collect()}
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in rows]
    assert [found[i]["n_tokens"] for i in range(len(rows))] == want
    assert [found[i]["over_limit"] for i in range(len(rows))] == [n > 100 for n in want]

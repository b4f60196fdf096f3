"""Token ids by runs equal those of the vocabulary's own library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from documents import frame
from emporium.llm.token_counts import count_tokens
from emporium.llm.tokens import RunCache

# Letters, digits, marks and every kind of space, in made-up order.
PARTS = ["a", "The", "'s", "'", "é", "é", "中文", "12", "½", "!", "...", "_", "😀", " ", "  ", "\n", "\t", "\r\n", " ", " ", "\x1c", "\x85", "\x00", "ſ", "'S"]


def test_runs_join_to_the_ids_of_the_whole_text(tokenizer):
    rng = random.Random(8)
    library, runs = Tokenizer.from_file(tokenizer), RunCache(tokenizer, list)
    special = [t.content for t in library.get_added_tokens_decoder().values()]
    for k in range(4000):
        text = "".join(rng.choices(PARTS + (special if k % 10 == 0 else []), k=rng.randint(0, 12)))
        ids = [x for run in runs.of(text) for x in run]
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_counts(spark, tokenizer):
    texts = [None, "", "one two  three", "word " * 3000, "é" * 100]
    docs = frame(spark, [(k, t, "en", "a") for k, t in enumerate(texts)])
    library = Tokenizer.from_file(tokenizer)
    found = {r.doc_id: tuple(r.tokens) for r in count_tokens(docs, tokenizer).collect()}
    assert found == {
        k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t in enumerate(texts)
    }

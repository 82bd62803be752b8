import os
import random
import struct

import pytest
from tokenizers import Tokenizer

from vectorloom.llm import bpe

ODD = [None, "", " \n", "a" * 3000, "Σας ΣΑΣ İstanbul ﬁ e\u0301 é", "x<|endoftext|>y <|startoftext|>", "a\x1cb \x85 c\u200bd", "don't I'LL we've",
       "日本語 😀👍🏽 １２３ ½", "\x00\x01 tab\tx", "lalalala anananana " * 30]


@pytest.fixture(scope="module")
def definition():
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_tokens_and_decoded_text_equal_the_library(documents, definition):
    rng = random.Random(3)
    texts = dict(enumerate(ODD + ["".join(rng.choices("aeinthorséß'.,!0 \n日", k=80)) for _ in range(300)]))
    library = Tokenizer.from_str(definition)
    rows = bpe.decode(bpe.encode(documents(texts), definition), definition).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids)) == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_verified_proposals_equal_step_by_step_merging(definition):
    words = bpe.WordBpe(definition)
    rng = random.Random(4)
    sample = ["".join(rng.choices("aeinthorsl", k=rng.randrange(1, 25))) for _ in range(3000)]
    merged = [words.merge(w) for w in sample]
    assert words.encode_words(sample) == [struct.pack(f"<{len(m)}I", *m) for m in merged]
    assert 0 < sum(words.propose(w) == m for w, m in zip(sample, merged, strict=True)) < len(sample)
    letters = [words.ids[c] for c in sample[0][:-1]] + [words.ids[sample[0][-1] + "</w>"]]
    assert words.merge_long(letters) == merged[0]

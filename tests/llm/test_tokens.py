import json
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelytics.llm import bpe, token_counts, token_files


@pytest.fixture(scope="module")
def byte_bpe(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    vocabulary = bpe.Vocabulary(Path(path).read_bytes())
    return path, Tokenizer.from_file(path), bpe.Encoder(vocabulary), bpe.Decoder(vocabulary)


def test_encoder_equals_the_library(byte_bpe):
    _, library, encoder, decoder = byte_bpe
    random.seed(7)
    parts = ["a", "the", "ing", "  ", " ", "\n", "'s", "'", "é", "日本", "\x1c", "!", "1", "<|endoftext|>", "　", "\x85", "😀", "́"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(2000)]
    texts += ["".join(random.choices(letters, k=5000)) for letters in ("a", "ab", "-", "ha", "=", "etaoinshrdlu")]
    for text in texts:
        ids = np.frombuffer(encoder.text(text), "<i4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids
        assert decoder.text(ids) == library.decode(ids, skip_special_tokens=False)


def test_no_text_beyond_the_lookahead_changes_stable_tokens(byte_bpe):
    _, library, encoder, _ = byte_bpe
    random.seed(8)
    sizes = encoder.vocabulary.token_bytes
    for _ in range(300):
        word = "".join(random.choices("etaoinshr", k=400))
        whole, ends = library.encode(word, add_special_tokens=False).ids, 0
        start = library.encode(word[:300], add_special_tokens=False).ids
        for a, b in zip(whole, start):
            ends += len(sizes[a])
            if ends > 300 - encoder.lookahead:
                break
            assert a == b


def test_broken_bytes_decode_as_in_the_library(byte_bpe):
    _, library, _, decoder = byte_bpe
    random.seed(9)
    for _ in range(200):
        ids = random.choices(range(50_257), k=40)
        assert decoder.text(ids) == library.decode(ids, skip_special_tokens=False)


def test_encoding_and_decoding_odd_rows(byte_bpe, odd_docs, no_docs):
    path, library, _, _ = byte_bpe
    texts = sorted((r.text or "") for r in odd_docs.collect())
    got = bpe.decode(bpe.encode(odd_docs, path), path).collect()
    assert sorted(r.decoded for r in got) == texts
    assert all(r.token_ids == library.encode(r.decoded, add_special_tokens=False).ids for r in got)
    both = bpe.encode_and_decode(odd_docs, path)
    assert sorted(both.collect(), key=str) == sorted(got, key=str)
    assert bpe.token_digests(no_docs, path).count() == 0


def test_two_vocabularies_of_one_file_name(byte_bpe, odd_docs, tmp_path):
    path, library, _, _ = byte_bpe
    spec = json.loads(Path(path).read_text())
    spec["model"]["merges"] = []
    other = tmp_path / Path(path).name
    other.write_text(json.dumps(spec))
    texts = odd_docs.where("length(text) < 100 and doc_id = 5")
    by_bytes, by_merges = (bpe.encode(texts, str(p)).first().token_ids for p in (other, path))
    assert len(by_bytes) == len("one SHORT text.") and by_merges == library.encode("one SHORT text.").ids


def test_token_files_hold_what_the_library_encodes(spark, tokenizers, odd_docs, no_docs, tmp_path):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    files = token_files.write_token_files(odd_docs, path, f"file://{tmp_path}", end_id=2)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    rows = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(got, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, row.token_ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(no_docs, path, f"file://{tmp_path}/none")).count() == 0


def test_damaged_token_file_is_noticed(tmp_path):
    path = str(tmp_path / "tokens.zst")
    writer = token_files.TokenFileWriter(path, 2)
    for i in range(3):
        writer.add(i, np.arange(1000 * i, 1000 * i + 50, dtype="<u2").tobytes())
    writer.close()
    assert token_files.TokenFile(path).document(2)[0] == 2000
    file = token_files.TokenFile(path)
    file.entries = file.entries.copy()
    file.entries["checksum"][1] += 1  # a made-up fault
    assert file.document(0)[0] == 0
    with pytest.raises(ValueError, match="damaged"):
        file.document(1)


def test_token_counts_are_those_of_the_most_probable_split(spark, tokenizers, odd_docs, no_docs):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    scores = token_counts.piece_scores(path)
    counts = token_counts.WordCounts(scores)
    random.seed(4)
    for word in [" token", "s", "été", *("".join(random.choices("abcdest", k=random.randint(1, 12))) for _ in range(500))]:
        text, best = word.encode(), [(0.0, 0)]
        for end in range(1, len(text) + 1):
            ends = [(best[i][0] + scores[text[i:end]], best[i][1] - 1) for i in range(end) if text[i:end] in scores]
            best.append(max(ends))
        assert counts[word] == -best[-1][1]
    got = token_counts.count_tokens(odd_docs, path).collect()
    assert len(got) == odd_docs.count() and all(r.n_tokens >= r.n_words for r in got)
    assert sum(r.n_tokens == 0 for r in got) == 3
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_search_for_pieces_stops_where_none_can_begin():
    class Tallied(dict):
        asked = 0

        def get(self, key):
            self.asked += 1
            return super().get(key)

    counts = token_counts.WordCounts({b"a": -2.0, b"b": -2.0, b"ab": -3.0, b"-" * 100: -9.0})
    counts.ends = Tallied(counts.ends)
    counts.learn(["ab" * 40, "ab" * 40 + "a", "ab" * 40])
    assert (counts["ab" * 40], counts["ab" * 40 + "a"]) == (40, 41)
    assert counts.ends.asked <= 3 * 81

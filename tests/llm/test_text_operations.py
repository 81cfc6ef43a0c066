"""Operations on single texts against plain versions, with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobledger.llm import html_text, packing, quality, secret_scan, token_files
from jobledger.llm.encoding import Encoder
from jobledger.llm.tables import vocabulary
from jobledger.llm.words import word_hashes

TEXTS = ["Hello, World! don't stop", None, "", "  two  spaces\n\nand lines ", "é,Ünïcode—dash naïve space 　x", "word " * 3000, "12.5% of A1b2 ,x 'tis", "<|endoftext|> is text", "Hello, World! don't stop"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, start string, n_tokens int")


def test_words_are_runs_of_other_bytes_than_white_space():
    hashes, first = word_hashes(pa.array(TEXTS, pa.string()))
    plain = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in TEXTS]
    assert np.diff(first).tolist() == list(map(len, plain))
    pairs = set(zip([w for t in plain for w in t], hashes.tolist()))
    assert len(pairs) == len({w for w, _ in pairs}) == len({h for _, h in pairs})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_encode_as_whole_texts_do(name):
    encoder = Encoder(vocabulary(name))
    texts = [*TEXTS, "one<|endoftext|>two", "a <|ENDOFTEXT|> b", "<|startoftext|>", "plain words"]
    ids, first = encoder.encode(pa.array(texts, pa.string()))
    library = Tokenizer.from_file(vocabulary(name))
    for text, a, b in zip(texts, first, first[1:]):
        assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_come_back_from_any_place(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    for a, b in ((0, 1001), (5, 6), (333, 900), (7, 7)):
        assert token_files.unpack(packed, bits, a, b).tolist() == ids[a:b].tolist()


def test_token_files_round_trip(spark, documents, tmp_path):
    path = str(tmp_path / "ids")
    token_files.write_token_files(documents, path, vocabulary("word_bpe_49k.json"), 49_408, end=1)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    encoder, at = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), 0
    assert [r.doc_id for r in rows] == [None, 0, 0, 1, 2, 4, 5, 6, 7, 8]
    for r in rows:
        ids = encoder.encode(TEXTS[3 if r.doc_id is None else r.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)


def test_packing_fills_sequences_without_gaps(documents):
    rows = packing.pack_documents(documents).collect()
    assert {r.doc_id for r in rows} == {None, *range(9)} - {3}
    places: dict[int, list] = {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= packing.TOKENS
    assert packing.pack_documents(documents.limit(0)).count() == 0


@pytest.mark.parametrize("by", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(by):
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    place = packing.best_fit(lengths, (100, 3, 6000.0 + 4000), (1.0, 0.3, 0.3), by)
    for s in range(place.max() + 1):
        own = lengths[place == s]
        assert 0 < len(own) <= 3 and own.sum() <= 100 and (own.astype(float) ** 2).sum() <= 10_000


def test_each_capacity_can_decide():
    # Three documents fill a sequence before its tokens do.
    assert np.bincount(packing.best_fit(np.full(7, 2), (100, 3, 1e9))).tolist() == [3, 3, 1]
    # The attention cost of 60 and 40 together is 5200.
    assert packing.best_fit(np.array([60, 40, 30]), (100, 10, 4600.0)).tolist() == [0, 1, 0]
    # The last piece fills the tokens of any sequence; of documents the third has the least left, of attention cost the first.
    lengths, capacities = np.array([80, 80, 50, 30, 20]), (100, 4, 7000.0)
    assert packing.best_fit(lengths, capacities, (1.0, 1.0, 0.0)).tolist() == [0, 1, 2, 2, 2]
    assert packing.best_fit(lengths, capacities).tolist() == [0, 1, 2, 2, 0]


def test_secrets_among_bytes_that_are_no_text():
    # Made-up credentials.
    url = "".join(f"%{b:02x}" for b in b"secret=hunter22")
    assert secret_scan.joined(secret_scan.secrets_of(f"x {url}%ff%c3 y")[1]) == f"assign:2:{2 + len(url)}"
    units = "".join(f"\\u{b:04x}" for b in b"secret=hunter22")
    assert secret_scan.joined(secret_scan.secrets_of(f"x {units}\\ud800 y")[1]) == f"assign:2:{2 + len(units)}"


def test_secrets_anywhere_in_long_and_joined_streams():
    # Made-up credentials, behind more text than is inflated at once and in a second member.
    filler = b"plain words " * 400_000
    for data in (zlib.compress(filler + b" password=hunter2222 "), gzip.compress(b"first") + gzip.compress(b"the password=hunter2222 ")):
        text = base64.b64encode(data).decode()
        assert {s.kind for s in secret_scan.secrets_of(text)[1]} == {0}


def test_secrets_under_encodings(spark):
    # Made-up credentials.
    key = "AKIA" + "ABCDEFGH12345678"
    rows = [f"é password = 'abc123' and {key}", "x " + base64.b64encode(b"the secret: hunter22").decode() + " y", "token%3D%22abcdefgh", "x " + base64.b64encode(zlib.compress(f"id {key}".encode())).decode(), "secret=abcdef", "token: abc, plain words", None, "", "0123456789abcdef" * 2]
    found = secret_scan.scan_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.spans for r in found] == ["assign:2:20,access:26:46", "assign:2:30", "assign:0:19", f"access:2:{len(rows[3])}", "assign:0:13", "", "", "", "hex:0:32"]
    assert [(r.n_assign, r.n_access, r.n_hex) for r in found][:2] == [(1, 1, 0), (0, 0, 0)]
    assert found[0].base_sha256 == hashlib.sha256(b"assign:2:20,access:26:46").hexdigest()
    assert secret_scan.redacted(rows[0]) == "é [assign]' and [access]"


@pytest.mark.parametrize("width", [64, 76])
@pytest.mark.parametrize("packed", [bytes, zlib.compress, gzip.compress])
def test_secrets_in_wrapped_base64(width, packed):
    # Made-up credentials.
    random = np.random.default_rng(4)
    plain = " ".join(random.choice(list("bcdfgh"), 5).tobytes().decode("utf-32-le") for _ in range(60))
    for at in range(30, 90, 7):
        code = base64.b64encode(packed(f"{plain[:at]} password=hunter2222 {plain[at:]}".encode())).decode()
        text = "Key:\n" + "\n".join(code[i : i + width] for i in range(0, len(code), width)) + "\nend of key"
        assert [s.kind for s in secret_scan.secrets_of(text)[1]] == [0]
        assert "[assign]" in secret_scan.redacted(text)


@pytest.mark.parametrize("before", ["/path/", "/a/", "id_", "x-y-"])
def test_secrets_in_base64_after_other_characters_and_among_other_bytes(before):
    # Made-up credentials.
    for data in (b"the secret: hunter22", b"\x00\x01secret: hunter22\xff\xfe", zlib.compress(b"the secret: hunter22")):
        text = before + base64.b64encode(data).decode()
        assert secret_scan.joined(secret_scan.secrets_of(text)[1]) == f"assign:0:{len(text)}"


def test_nested_encodings_end():
    text = "secret: abcdefgh"
    for _ in range(4):
        text = base64.b64encode(text.encode()).decode()
    assert secret_scan.joined(secret_scan.secrets_of(text)[1]) == f"assign:0:{len(text)}"
    assert secret_scan.secrets_of("%25" * 50)[1] == []


def test_main_text_leaves_boilerplate_out():
    page = """<html><head><title>no</title><style>p{}</style></head><body class="with-sidebar"><header>Site</header><nav><a>no</a></nav>
    <div id="cookie-notice">no</div><article><h1>A  title</h1><p><b>Long &amp; good text of the article,<br>which goes on.<p>Short.</p><aside>no</aside>
    <form>no</form><script>var t="</p>no";</script></article><section class="comments"><p>no, a reader's comment</p></section><footer>no</footer>"""
    assert html_text.main_text(page) == "A title Long & good text of the article, which goes on. Short."
    assert html_text.main_text(None) == html_text.main_text("<nav>no</nav>") == ""


def test_main_text_under_names_of_side_matter():
    long = "Long and good text of the article, which goes on. " * 6
    side = '<div class="sidebar"><p>no, a list of other pages</p></div><div class="comments"><article class="comment">no, a comment</article></div>'
    for page in (
        f'<div id="page" class="with-sidebar"><article><p>{long}</p></article>{side}</div>',
        f'<article class="post category-social"><p>{long}</p></article>{side}',
        f'<article><div class="social post"><p>{long}</p></div></article>{side}',
        f'<div class="search content"><p>{long}</p></div><div class="sidebar"><p>no</p></div>',
    ):
        assert html_text.main_text(page) == long.strip()


def test_main_text_without_end_tags():
    long = "Long and good text of the article, which goes on. " * 6
    assert html_text.main_text(f'<article><ul><li class="ad">BUY NOW<li>{long}</ul><p>End of the article.</article>') == f"{long}End of the article."
    assert html_text.main_text(f'<article><dl><dt class="promo">BUY<dd>{long}</dl></article>') == long.strip()
    assert html_text.main_text(f'<article><table><tr><td class="ads">BUY<td>{long}<tr><td>More of it.</table></article>') == f"{long}More of it."
    nested = f'<article><ul><li class="ad">BUY<ul><li>NOW</ul><li>{long}</ul></article>'
    assert html_text.main_text(nested) == long.strip()


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, 5), (None, None, "<p>é</p>", 6), (1, "u", "", 7)], "page_id long, url string, html string, text int")
    assert sorted(r.n_chars for r in html_text.extract_pages(pages).collect()) == [0, 0, 1]


def test_quality_on_texts_not_learned_from(spark):
    random = np.random.default_rng(5)
    words = ["".join(random.choice(list("abcdeilnorst"), random.integers(2, 9))) for _ in range(300)]
    good = [" ".join(random.choice(words, 60)).capitalize() + "." for _ in range(150)]
    poor = [" ".join(w.upper() + "!!" for w in random.choice(words, 60)) for _ in range(150)]
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + poor)]
    data = spark.createDataFrame([*rows, (None, None, None), (999, "", None)], "doc_id long, text string, quality int")
    found = quality.score_documents(data.select("doc_id", "text"), data.select("doc_id", "quality"), lambda d: d % 2 == 0).collect()
    assert len(found) == 302 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.predicted == (r.doc_id < 150) for r in found if r.held_out and r.doc_id < 300]) > 0.95
    unknown = quality.score_documents(data.select("doc_id", "text"), data.select("doc_id", F.lit(None).cast("int").alias("quality")))
    assert {r.score for r in unknown.collect()} == {0.5}


def test_isotonic_levels_never_fall():
    levels = quality.increasing(np.array([0.0, 0.6, 0.4, 0.5, 1.0]), np.ones(5))
    assert np.allclose(levels, [0, 0.5, 0.5, 0.5, 1])

"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import base64
from random import Random

from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tripflow.llm.secret_scan import scan_secrets


def scan_texts(spark, texts):
    """Return the (kind, matched substring) pairs detected in each text."""
    result = (
        scan_secrets(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(kind, texts[r.doc_id][start:end]) for kind, start, end in r.spans]
        for r in result
    ]


def test_matches_patterns_and_enforces_minimum_lengths(spark):
    access_key, hex_key = "AKIA" + "Z" * 16, "ab" * 12
    cases = {
        "🙂 é PassWord' : 'hunter22' rest": [("assign", "PassWord' : 'hunter22")],
        "api_key=12345 apikey=123456": [("assign", "apikey=123456")],
        "secret:token:abcdefgh": [],
        "ſecret=abcdefgh token\t=abcdefgh": [],
        f"x{access_key}y {access_key[:-1]}": [("access", access_key)],
        f"{hex_key}g{hex_key[1:]} {hex_key.upper()}": [("hex", hex_key)],
        f"token={hex_key}": [("assign", f"token={hex_key}"), ("hex", hex_key)],
    }
    assert scan_texts(spark, list(cases)) == list(cases.values())


def test_flags_random_strings_after_sensitive_keywords_as_novel(spark):
    rng = Random(0)
    templates = [
        "Authorization: Bearer {0}\n",
        'signingKey("{0}"); old = "{0}"',
        "the pwd is {0} now",
    ]
    keys = [
        base64.b64encode(rng.randbytes(size)).decode() for size in range(12, 200, 3)
    ]
    keys += [rng.randbytes(size).hex().upper() for size in range(8, 80, 2)]
    texts = [
        f"{generate_text(key)}\n{rng.choice(templates).format(key)} {generate_text(0)}"
        for key in keys
    ]
    expected = [[("novel", key)] * text.count(key) for key, text in zip(keys, texts)]
    assert scan_texts(spark, texts) == expected


def test_scans_every_string_in_sensitive_line_or_block(spark):
    # Synthetic keys generated from random bytes.
    keys = [base64.b64encode(Random(seed).randbytes(48)).decode() for seed in range(26)]
    key_a, key_b, pem_body = *keys[:2], "\n".join(keys)
    cases = {
        f'tokens = ["{key_a}", "{key_b}"]': [key_a, key_b],
        f'password = decrypt_with_default("{key_a}")': [key_a],
        f"the password, {generate_text(1, 20)}, is {key_a}": [key_a],
        f'tokens = [\r\n    "{key_a}",\r\n    "{key_b}"\r\n]\r\nchecksum {keys[2]}': [
            key_a,
            key_b,
        ],
        f"secrets:\n- {key_a}\n- {key_b}\nchecksum: {keys[2]}": [key_a, key_b],
        f"-----BEGIN PRIVATE KEY-----\n{pem_body}\n-----END PRIVATE KEY-----": keys,
    }
    detections = scan_texts(spark, [f"{generate_text(0)}\n{text}" for text in cases])
    assert [
        [text for kind, text in spans if kind == "novel"] for spans in detections
    ] == [*cases.values()]


def test_ignores_identifiers_placeholders_and_non_sensitive_random_strings(spark):
    random_string = base64.b64encode(Random(1).randbytes(30)).decode()
    texts = [
        "the token comes from getDatabaseConnectionSettings()",
        "Bearer YOUR_ACCESS_TOKEN_PLACEHOLDER",
        "private key xxxxxxxxxxxxxxxxxxxxxxxx",
        "qzvex_bruntlow_wyxkap = load()\nuse_token(qzvex_bruntlow_wyxkap)",
        f"checksum {random_string} of the monkey {random_string}",
        f"secret\n{random_string}",
    ]
    assert scan_texts(spark, texts) == [[]] * len(texts)


def test_ignores_identifiers_built_from_corpus_vocabulary(spark):
    snippet = "auth(quorblaxianVendrithZumploke)"
    corpus_texts = [
        f"{n} quorblaxian vendrith zumploke; key {'x' * 20}" for n in range(2)
    ]
    assert scan_texts(spark, [snippet])[0] == [("novel", "quorblaxianVendrithZumploke")]
    assert scan_texts(spark, [snippet, *corpus_texts])[0] == []


def test_scans_edge_case_rows_without_truncation(spark):
    rows = [*make_edge_case_rows(), (1, generate_text(1, 40_000) + " passwd=abcdef")]
    result = scan_secrets(with_conflicting_columns(make_documents_df(spark, rows)))
    kinds = collect_sorted_rows(result, "doc_id", "spans.kind")
    assert len(kinds) == len(rows)
    assert [row for row in kinds if row[1]] == [(-7, ["hex"]), (1, ["assign"])]

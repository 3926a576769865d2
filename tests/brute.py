"""Plain-Python versions of the text and vector rules, for checking Spark jobs.

They read the Parquet files with pandas and loop over rows, which is only
sensible for the small test tables.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import regex

WORD = r"[\p{L}\p{N}_]"
WORD_TOKENS = regex.compile(
    rf"{WORD}+(?=n't(?!{WORD}))|n't(?!{WORD})|'(?:s|m|d|ll|re|ve)(?!{WORD})|{WORD}+"
    r"|[^\p{L}\p{N}_\p{White_Space}]")


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def strip_bom(text: str) -> str:
    return text[1:] if text.startswith("﻿") else text


def word_tokens(text: str) -> list[str]:
    return WORD_TOKENS.findall(strip_bom(text))


def text_vector(text: str, vocab: dict[str, np.ndarray], width: int) -> tuple[np.ndarray, int]:
    known = [vocab[t.lower()] for t in word_tokens(text) if t.lower() in vocab]
    if not known:
        return np.zeros(width), 0
    return np.mean(np.stack(known), axis=0), len(known)


def vocab_of(data_dir: str) -> tuple[dict[str, np.ndarray], int]:
    wv = table(data_dir, "word_vectors")
    vocab = {t: np.asarray(v, dtype=np.float64) for t, v in zip(wv["token"], wv["vector"])}
    return vocab, len(wv["vector"].iloc[0])


def judged_pairs(data_dir: str) -> pd.DataFrame:
    """(pair_id, query_text, doc_text) numbered by the smallest judged row_id."""
    fb = table(data_dir, "search_feedback")
    ok = fb["rater"].notna() & fb["query_text"].notna() & fb["doc_text"].notna() & (fb["vote"] != 0)
    ok &= ~(fb["vote"].fillna(1) == 0)
    rows = fb[ok]
    pairs = rows.groupby(["query_text", "doc_text"], as_index=False)["row_id"].min()
    pairs = pairs.sort_values("row_id").reset_index(drop=True)
    pairs["pair_id"] = np.arange(len(pairs))
    return pairs[["pair_id", "query_text", "doc_text"]]


def cosine(a: np.ndarray, b: np.ndarray):
    if not a.any() or not b.any():
        return None
    return float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b)))


def top_indices(values: np.ndarray, k: int) -> list[int]:
    order = sorted(range(len(values)), key=lambda i: (-values[i], -i))
    return order[:k]


PUNCT = r"!-/:-@\[-`{-~\p{P}"
PIECE_WORDS = regex.compile(rf"[^\p{{White_Space}}{PUNCT}]+|[{PUNCT}]")


def wordpiece(text: str | None, vocab: dict[str, int], unk: int) -> list[list[int]] | None:
    """Greedy longest-match pieces per word, the whole word unknown on failure."""
    if text is None:
        return None
    out = []
    for word in PIECE_WORDS.findall(text.lower()):
        if len(word) > 100:
            out.append([unk])
            continue
        ids, pos = [], 0
        while pos < len(word):
            for end in range(len(word), pos, -1):
                cand = word[pos:end] if pos == 0 else "##" + word[pos:end]
                if cand in vocab:
                    ids.append(vocab[cand])
                    pos = end
                    break
            else:
                ids = [unk]
                break
        out.append(ids)
    return out

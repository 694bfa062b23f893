"""Token counts by a dynamic programme over a trie of pre-tokens.

A pre-token is a word with its leading space.  The distinct pre-tokens of a
partition are visited in sorted order, which walks their trie: the best
forward scores of a shared prefix are computed once and reused, and the score
and token count at a pre-token's end are stored for all its occurrences.

Null and empty texts have no tokens.  White space between words counts as one
space.  A character that no piece covers becomes one token per UTF-8 byte.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from touchline.llm.words import chunks, per_text, words_of

SPACE = "▁"
#: Distinct pre-tokens remembered between batches; beyond it the memory starts anew.
REMEMBERED = 3_000_000


def unigram_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of a SentencePiece model's pieces.

    A merge-based vocabulary stores ranks instead; its pieces get
    probabilities that fall as the inverse of the rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in ids}
    if all(score == int(score) for score in scores.values()):
        ranked = sorted(scores, key=lambda piece: -scores[piece])
        total = math.log(sum(1 / (rank + 2) for rank in range(len(ranked))))
        return {piece: -math.log(rank + 2) - total for rank, piece in enumerate(ranked)}
    return scores


def count_pretokens(words: list[str], scores: dict[str, float]) -> dict[str, tuple[int, float]]:
    """Tokens and log-probability of the best segmentation of each distinct word."""
    longest = max(map(len, scores), default=1)
    worst = min(scores.values(), default=0.0) - 10
    get, out, previous = scores.get, {}, ""
    best, tokens = [0.0], [0]
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((word, previous)))
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top, n = best[end - 1] + worst * size, tokens[end - 1] + size
            for begin in range(max(0, end - longest), end):
                score = get(word[begin:end])
                if score is not None and best[begin] + score > top:
                    top, n = best[begin] + score, tokens[begin] + 1
            best.append(top)
            tokens.append(n)
        out[word] = (tokens[-1], best[-1])
        previous = word
    return out


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """doc_id, n_words, n_tokens and log_prob of every row of ``docs`` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(scores)

    def count(batches):
        table = shared.value
        seen, result = np.zeros(0, np.uint64), np.zeros((0, 2))
        for batch in chunks(batches):
            w = words_of(batch.column("text"))
            keys, first, which = np.unique(w.hashes, return_index=True, return_inverse=True)
            at = np.searchsorted(seen, keys)
            new = np.flatnonzero(np.append(seen, np.uint64(0))[at] != keys) if len(seen) else np.arange(len(keys))
            texts = [SPACE + bytes(w.data[w.start[i]:w.end[i]]).decode() for i in first[new]]
            found = count_pretokens(texts, table)
            if len(seen) > REMEMBERED:
                old = np.setdiff1d(np.arange(len(keys)), new, assume_unique=True)
                seen, result = keys[old], result[at[old]]
            seen = np.append(seen, keys[new])
            order = np.argsort(seen)
            result = np.concatenate([result, np.array([found[t] for t in texts]).reshape(-1, 2)])[order]
            seen = seen[order]
            per_word = result[np.searchsorted(seen, keys)][which]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": w.counts,
                "n_tokens": per_text(per_word[:, 0].astype(np.int64), w.first),
                "log_prob": per_text(per_word[:, 1], w.first)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_words long, n_tokens long, log_prob double")

"""Recover lost cipher keys by counting the dictionary matches for each candidate key.

Decrypting every text with every key would take 26 passes. Instead, the word list is encrypted
with every key and joined to the tokenised texts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.cipher import ALPHABET_SIZE, all_keys, decipher, encipher

# The cipher skips these two characters even though they lowercase to ASCII letters.
_LOWERS_TO_ASCII = "[\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}]"


def _tokenize(text: Column | str) -> Column:
    return F.split(text, " ")


def filter_usable_words(words: DataFrame) -> DataFrame:
    """Return distinct lowercase words with an ASCII letter, as only these can distinguish keys."""
    word = F.col("word")
    return (
        words.filter(word.rlike("[a-z]") & (F.lower(word) == word))
        .select("word")
        .distinct()
    )


def build_vocabulary(
    words: DataFrame, texts: DataFrame, text_col: str, min_texts: int
) -> DataFrame:
    """Combine the usable `words` with every a-z word that appears in at least `min_texts` texts.

    ``occurrences`` is a word's total count and ``reasons`` is its document frequency.
    """
    # Prepend each text's distinct tokens to its full token list to get both counts in one pass.
    tokens = (
        texts.select(_tokenize(F.lower(text_col)).alias("tokens"))
        .withColumn("once", F.array_distinct("tokens"))
        .withColumn("distinct_tokens", F.size("once"))
        .selectExpr(
            "distinct_tokens", "posexplode(concat(once, tokens)) AS (position, word)"
        )
        .selectExpr("word", "position < distinct_tokens AS once", "false AS listed")
    )
    known_words = filter_usable_words(words).selectExpr(
        "word", "NULL AS once", "true AS listed"
    )
    is_common_word = (F.col("reasons") >= min_texts) & F.col("word").rlike(
        r"\A[a-z]+\z"
    )
    return (
        tokens.unionByName(known_words)
        .groupBy("word")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.count_if(~F.col("once")).alias("occurrences"),
            F.count_if("once").alias("reasons"),
        )
        .filter(F.col("listed") | is_common_word)
    )


def score_keys(
    texts: DataFrame, text_col: str, words: DataFrame, *group_cols: str
) -> DataFrame:
    """Count each group's dictionary matches for keys 0 to 25 in the ``scores`` array.

    Groups with no matches are omitted.
    """
    encrypted_words = (
        filter_usable_words(words)
        .withColumn("key", F.explode(all_keys()))
        .select("key", encipher(F.col("word"), F.col("key")).alias("token"))
    )
    # Lowercasing and decryption commute, except for the two characters in _LOWERS_TO_ASCII.
    # Texts containing either are normalised separately for each key.
    text = F.col(text_col)
    only_key = F.col("only_key")
    lowercased = F.when(only_key.isNull(), F.lower(text)).otherwise(
        encipher(F.lower(decipher(text, only_key)), only_key)
    )
    count_exprs = ", ".join(f"count_if(key = {key})" for key in range(ALPHABET_SIZE))
    return (
        texts.withColumn(
            "only_key",
            F.explode_outer(F.when(text.rlike(_LOWERS_TO_ASCII), all_keys())),
        )
        .select(
            *group_cols, "only_key", F.explode(_tokenize(lowercased)).alias("token")
        )
        .join(encrypted_words, "token")
        .filter("only_key IS NULL OR only_key = key")
        .groupBy(*group_cols)
        .agg(F.expr(f"array({count_exprs}) AS scores"))
    )


def _best_key(scores: Column, lowest_key: int) -> dict[str, Column]:
    """Return the highest-scoring key at or above `lowest_key`, along with its score.

    Ties are broken by the smallest key. Both values are 0 if there is no match.
    """
    candidate_scores = F.slice(scores, lowest_key + 1, ALPHABET_SIZE)
    best_score = F.array_max(candidate_scores)
    key = F.array_position(candidate_scores, best_score) - 1 + lowest_key
    return {
        "recovered_key": F.when(best_score > 0, key).otherwise(0).cast("int"),
        "score": F.coalesce(best_score, F.lit(0)),
    }


def recover_texts(
    texts: DataFrame, text_col: str, words: DataFrame, *id_cols: str
) -> DataFrame:
    """Decrypt each text separately, adding ``recovered_key``, ``score`` and ``plain_text``.

    Keys range from 1 to 25. A text with no dictionary matches gets key 0 and is left unchanged.
    """
    return (
        texts.join(score_keys(texts, text_col, words, *id_cols), list(id_cols), "left")
        .withColumns(_best_key(F.col("scores"), lowest_key=1))
        .withColumn("plain_text", decipher(F.col(text_col), F.col("recovered_key")))
        .drop("scores")
    )


def recover_shared_keys(
    texts: DataFrame, text_col: str, words: DataFrame, group_col: str
) -> DataFrame:
    """Recover each group's shared key from the dictionary matches across all of its texts.

    The margin between ``score`` and ``runner_up_score`` indicates confidence in the key.
    """
    runner_up = F.coalesce(F.sort_array("scores", asc=False)[1], F.lit(0))
    return (
        texts.groupBy(group_col)
        .agg(F.count("*").alias("texts"))
        .join(score_keys(texts, text_col, words, group_col), group_col, "left")
        .withColumns(
            {**_best_key(F.col("scores"), lowest_key=0), "runner_up_score": runner_up}
        )
        .drop("scores")
    )

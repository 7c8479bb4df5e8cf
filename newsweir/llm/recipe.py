"""Production settings for source mixing and sequence packing, shared by the standalone queries and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsweir.llm.mixing import Mix, cyclic_weights, plan_mix
from newsweir.llm.packing import pack_pieces
from newsweir.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 4096


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of the same size as ``docs``, assigning ``SOURCE_WEIGHTS`` to the sources round-robin."""
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with the checksum ``ids_crc32``."""
    pieces = tokenize_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )

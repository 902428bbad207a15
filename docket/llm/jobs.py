"""Jobs over a folder of corpus tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docket.llm.archives import read_archives, write_archives
from docket.llm.benchmark_overlap import benchmark_matches
from docket.llm.chat import format_chats, read_turns, text_parts, text_under_loss
from docket.llm.language import fit_languages, label_languages
from docket.llm.line_windows import remove_repeated_lines
from docket.llm.near_duplicates import near_duplicates
from docket.llm.neighbours import nearest_vectors
from docket.llm.passages import remove_repeated_passages
from docket.llm.phrases import mine_phrases
from docket.llm.storage import Workspace
from docket.llm.token_counts import count_tokens
from docket.llm.tokenize import decode, encode
from docket.llm.toxicity import fit_lexicon, score_toxicity
from docket.sources.tables import read_table

#: Copies are grouped for removal from this similarity of their word shingles on, in percent.
COPY_THRESHOLD_PCT = 85
#: Documents with more tokens do not fit the model's context.
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str, folds: int) -> F.Column:
    """The fold of a document, by its id alone, for fitting on some and testing on the others."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network trained on three of four folds."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)))
    net = fit_languages(docs.where("not held_out"))
    return label_languages(docs.select("doc_id", "held_out", "text"), net).select("doc_id", "held_out", "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one has."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a lexicon learned on four of five folds."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    lexicon = fit_lexicon(docs, labels.where(_fold("doc_id", 5) != 0))
    scored = score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select("doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what is read back from the result."""
    chats = format_chats(turns.withColumn("parts", text_parts(F.col("text"))))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", text_under_loss(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, and the one of each group to keep."""
    return near_duplicates(read_table(spark, folder, "documents"), COPY_THRESHOLD_PCT)


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document and decode it again, with digests to compare runs and texts by."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizers)
    encoded = encode(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return decode(encoded.select("doc_id", "ids"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it exceeds the context."""
    docs = (read_table(spark, folder, "documents")
            .select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")))
    return (count_tokens(docs, tokenizer_file("word_bpe_49k.json", tokenizers))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("id % 20 = 0"), k=20)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to repeated passages, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    work = Workspace(spark, "archives")
    archives = work.save(write_archives(read_table(spark, folder, "pages"), f"{work.folder}/files"), "list")
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return mine_phrases(read_table(spark, folder, "documents"))

"""Queries that run each operator on a full table with production settings and return easily comparable columns."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from rackledger.llm.bpe import BytePairCodec, encode_documents
from rackledger.llm.chat_layouts import extract_turns
from rackledger.llm.chat_template import ChatTemplate, format_conversations
from rackledger.llm.documents import text_bytes
from rackledger.llm.exact_dedup import find_exact_duplicates
from rackledger.llm.mixing import Mixture, mix_sources
from rackledger.llm.passage_dedup import remove_repeated_passages
from rackledger.llm.quality import QualityModel, train_quality_model
from rackledger.llm.sharding import assign_shards
from rackledger.llm.simhash import find_near_duplicates
from rackledger.llm.top_k import quantize, top_inner_products
from rackledger.llm.url_filter import (
    count_page_words,
    classify_urls,
    label_by_keywords,
    train_url_model,
)
from rackledger.llm.url_rules import UrlRule
from rackledger.sources.tables import Source, resolve_table_location, scan_source

QUALITY_THRESHOLD = 0.3
URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return scan_source(
        spark,
        resolve_table_location(source, table),
        StructType(),
        table,
        keep_extra=True,
    )


def embedding_top_k(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top 10 other embeddings by integer inner product for each embedding whose id is divisible by 100."""
    vectors = read_corpus(spark, source, "embeddings").withColumn(
        "vector", quantize(col("embedding"), 1024)
    )
    return top_inner_products(vectors.filter(col("vec_id") % 100 == 0), vectors, 10)


def token_digests(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return tokenize(read_corpus(spark, source, "documents")).drop("token_ids")


def tokenize(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` and return the `token_digests` columns followed by `token_ids`."""
    return encode_documents(docs, BytePairCodec(), decoded=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def document_shards(spark: SparkSession, source: Source) -> DataFrame:
    """Shuffle documents into 24 shards of equal row count and return their shard, slot, stored size and checksum."""
    return assign_shards(
        read_corpus(spark, source, "documents").select("doc_id", "text"), 24
    ).select(
        "doc_id",
        (length(text_bytes()).cast("long") + 8).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Map each document to the canonical document among those with identical text, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, source, "documents"))


def conversation_digests(records: DataFrame) -> DataFrame:
    """Format chat records in any supported layout, then hash the turns and loss text parsed back from the output.

    An unsplit conversation is hashed in the task that formats it. The parts of a longer one are formatted and parsed
    separately, and are only reassembled for hashing, because SHA-256 must process the full text sequentially.
    """

    def build_digests(turns: Column, loss: Column) -> Column:
        loss_chars = length(loss).cast("long").alias("loss_chars")
        return struct(
            sha2(turns, 256).alias("turns_sha256"),
            loss_chars,
            sha2(loss, 256).alias("loss_sha256"),
        )

    template = ChatTemplate()
    formatted = col("formatted")
    parts = format_conversations(extract_turns(records), template).withColumn(
        "turns", template.read_turns(formatted)
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss = template.read_spans(formatted, col("loss_spans"))
    parsed = parts.withColumns(
        {"lines": array_join(lines, ""), "loss": array_join(loss, "")}
    )
    split_part = when(~col("whole"), struct(isnull("part"), "part", "lines", "loss"))
    aggregated = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length(formatted)).alias("formatted_chars"),
        F.max(when(col("whole"), build_digests(col("lines"), col("loss")))).alias(
            "digests"
        ),
        sort_array(collect_list(split_part)).alias("parts"),
    )
    digests = coalesce(
        "digests",
        build_digests(array_join("parts.lines", ""), array_join("parts.loss", "")),
    )
    return aggregated.withColumn("digests", digests).select(
        "conv_id", "n_turns", "digests.*", "formatted_chars"
    )


def source_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's word usage in the standard mix, along with the size and target of its source."""
    return build_standard_mix(read_corpus(spark, source, "documents")).usage()


def build_standard_mix(docs: DataFrame) -> Mixture:
    """Build a mixture 1.5x the corpus size, with source weights cycling 3, 1, 2 and at most two epochs per source."""
    return mix_sources(
        docs,
        lambda sources: list(islice(cycle((3, 1, 2)), len(sources))),
        share=1.5,
        max_epochs=2,
    )


def quality_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out from training."""
    scored = train_corpus_quality_model(spark, source).score(
        read_corpus(spark, source, "documents")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def train_corpus_quality_model(spark: SparkSession, source: Source) -> QualityModel:
    """Train a quality model on the corpus labels, holding out 20% for evaluation."""
    labels = read_corpus(spark, source, "labels").filter(~_is_holdout())
    return train_quality_model(read_corpus(spark, source, "documents"), labels)


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page's URL by `URL_RULES`, falling back to a model trained on keyword-labelled spam sites."""
    pages = read_corpus(spark, source, "pages")
    return classify_urls(
        pages,
        URL_RULES,
        train_url_model(label_by_keywords(pages), count_page_words(pages)),
    )


def near_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Fingerprints are linked when their Hamming distance is at most 4.
    """
    components = find_near_duplicates(read_corpus(spark, source, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-document removal statistics for repeated 400-byte substrings, and a digest of the remaining text."""
    cleaned = remove_repeated_passages(
        read_corpus(spark, source, "documents"), min_bytes=400
    )
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )

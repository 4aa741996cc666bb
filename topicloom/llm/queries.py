"""Queries that run each operator with production settings on a folder of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicloom.cluster import checkpoint
from topicloom.functions.once import explode_once
from topicloom.functions.vectors import all_in_range
from topicloom.llm.decontamination import SpacedSeedMatcher
from topicloom.llm.embedding_duplicates import SmallWorldIndex
from topicloom.llm.fuzzy_lines import drop_repeated_lines
from topicloom.llm.language import fit_language_model, identify_languages
from topicloom.llm.lexical_search import LexicalSearch
from topicloom.llm.near_duplicates import OrderMinHash
from topicloom.llm.packing import pack_sequences
from topicloom.llm.secret_scan import (
    RandomnessModel,
    find_secrets,
    generate_labelled_samples,
)
from topicloom.llm.sharding import assign_shards
from topicloom.llm.substrings import remove_repeated_passages
from topicloom.llm.tokens import (
    count_tokens,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from topicloom.llm.warc import normalize_archives, write_archives
from topicloom.llm.whitening import Whitening
from topicloom.sources.files import create_scratch_folder

NUM_SHARDS = 40
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
PASSAGE_WORDS = 35
WHITENED_COMPONENTS = 16
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _text_as_utf8() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, and whether it is the canonical document."""
    return OrderMinHash().classes(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards, balanced by row count and stratified by source."""
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.length(_text_as_utf8()).cast("long") + 16).alias("size"),
        F.crc32(_text_as_utf8()).alias("text_crc32"),
        "source",
    )
    return assign_shards(checkpoint(manifest), NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's degree and connected component in the graph of pairs with cosine similarity >= 0.95."""
    return SmallWorldIndex().components(read_table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    token_counts = count_tokens(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return token_counts.select(
        "doc_id",
        F.length(_text_as_utf8()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    predicted_df = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predicted_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by kind and a digest of the pattern matches."""
    documents = read_table(spark, folder, "documents")
    scanned_df = find_secrets(
        documents,
        RandomnessModel.fit(generate_labelled_samples(documents)),
        with_names=True,
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    pattern_kinds = ("assign", "access", "hex")
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether, and by how much, each document overlaps benchmark items."""
    return SpacedSeedMatcher().report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position in the packed 2,048-token sequences, with a checksum of its token ids."""
    documents = read_table(spark, folder, "documents")
    pieces = tokenize_into_pieces(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    manifest = pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return pack_sequences(checkpoint(manifest), SEQUENCE_TOKENS)


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), passages AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    QUALIFY count(*) OVER ahead = 35
), covered AS (
    SELECT doc_id, unnest(range(place, place + 35)) AS place
    FROM (FROM passages QUALIFY count(*) OVER (PARTITION BY passage) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words removed as repeated passages, and a digest of the remaining text."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, folder, "documents"), PASSAGE_WORDS
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


BEST_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), counts AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS size
    FROM terms WHERE NOT is_item GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS words FROM counts
), shares AS (
    SELECT doc_id, term,
        floor(1000 * ln((2 * documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
            * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * size * documents // words))) AS share
    FROM counts, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(share)::BIGINT AS score
    FROM shares JOIN (SELECT DISTINCT id, term FROM terms WHERE is_item) USING (term)
    GROUP BY id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return LexicalSearch().rank(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS original,
        strlen(payload) >= 1000 AND page_id < original AS repeats
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(repeats, 'revisit', 'response') AS record_type, if(repeats, original, NULL) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read back each record's metadata.

    For response records, size and digest are computed from the payload. Revisit records have no payload, so
    the values come from their headers and describe the original record's payload.
    """
    output_folder = create_scratch_folder(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), f"{output_folder}/monolithic")
    records = normalize_archives(
        spark, f"{output_folder}/monolithic", f"{output_folder}/seekable"
    ).read()
    fields = F.col("fields")
    is_response = fields["warc-type"] == "response"
    declared_bytes = F.col("http")["content-length"].cast("long")
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return records.select(
        fields["page-id"].cast("long").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's top 16 whitened components, fitted on the ``n`` distinct vectors quantized to 1/64.

    ``deviation`` is the exact squared distance from the mean times ``n`` squared, or null on 64-bit overflow.
    Vectors are dropped if :meth:`Whitening.fit` cannot use them or they are too large to quantize exactly as doubles.
    """
    embedding = F.col("embedding")
    max_abs = 2.0**52 / GRID_STEPS
    quantized = F.transform(
        embedding, lambda x: F.floor(x.cast("double") * GRID_STEPS) + GRID_ORIGIN
    )
    valid_df = read_table(spark, folder, "embeddings").filter(
        all_in_range(embedding, -max_abs, max_abs)
    )
    vectors = valid_df.select("vec_id", quantized.alias("embedding"))
    distinct_vectors = checkpoint(vectors.select("embedding").distinct())
    whitening = Whitening.fit(distinct_vectors, components=WHITENED_COMPONENTS)

    count = F.lit(whitening.moments.count).cast("long")
    entries = distinct_vectors.filter(F.size(embedding) == len(whitening.axes)).select(
        F.posexplode(embedding)
    )
    sums = F.lit(
        [
            total
            for _, total in sorted(
                entries.groupBy("pos").agg(F.try_sum("col")).collect()
            )
        ]
    )
    diffs = F.zip_with(
        embedding,
        sums.cast("array<long>"),
        lambda x, s: F.try_subtract(F.try_multiply(count, x), s),
    )
    deviation = F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    components = explode_once(
        whitening.apply(vectors.withColumn("deviation", deviation)),
        "whitened",
        "place",
        "value",
    )
    return components.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.lit(whitening.explained.tolist())
        .cast("array<double>")[F.col("place")]
        .alias("explained"),
        F.lit(whitening.identity_error(distinct_vectors)).alias("identity_error"),
    )

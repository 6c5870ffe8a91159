"""Jobs that apply the corpus operators to whole tables."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.llm.ball_kmeans import QuantizerSettings, compress_vectors
from shortlist.llm.digest_index import DigestIndex
from shortlist.llm.integer_vectors import quantize_embeddings
from shortlist.llm.language import identify_languages, build_language_profiles
from shortlist.llm.lsh_forest import ForestSettings, cluster_near_duplicates
from shortlist.llm.mixing import mix_sources
from shortlist.llm.packing import PackingSettings, pack_related_documents
from shortlist.llm.range_join import cluster_duplicate_embeddings
from shortlist.llm.sentence_pieces import PieceModel, decoded_text, encode_texts
from shortlist.llm.sharding import assign_shards
from shortlist.llm.stupid_backoff import BackoffSettings, compute_backoff_scores
from shortlist.llm.tables import read_table, text_or_empty
from shortlist.llm.toxicity import THRESHOLD, ToxicityModel
from shortlist.llm.va_file import ClusteringSettings, cluster_vectors
from shortlist.llm.wrappers import extract_main_text
from shortlist.operators.joins import lookup_join


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document's id hashes to `fold`. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _is_toxicity_holdout() -> Column:
    return _in_fold(1, 3)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, holding out the labels of a third of the documents for evaluation."""
    return ToxicityModel.fit(docs, labels.filter(~_is_toxicity_holdout()))


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace each packed piece's token ids with a checksum that a data loader can use to verify its own tokens."""
    layout_cols = "doc_tokens", "sequence_id", "offset", "similarity"
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *layout_cols
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page using its host's template."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter of the documents are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, build_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = THRESHOLD
) -> DataFrame:
    """Score every document for toxicity, even if obfuscated. A third of the labels are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_toxicity(docs, read_table(spark, data_dir, "labels")).score()
    scored = docs.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fluency_scores(
    spark: SparkSession, data_dir: str, settings: BackoffSettings = BackoffSettings()
) -> DataFrame:
    """Score every document with a leave-one-out n-gram language model."""
    return compute_backoff_scores(
        read_table(spark, data_dir, "documents"), settings=settings
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Flag which row to keep for each distinct text, and add the text digests to the index in `index_dir`."""
    results = DigestIndex(spark, index_dir).add(
        read_table(spark, data_dir, "documents")
    )
    return results.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Cluster documents that share most of their word shingles, and flag one per cluster to keep."""
    clusters = cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), settings
    )
    return clusters.select("doc_id", "class_id", "n_links", "kept")


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Link same-label embeddings with cosine similarity >= `min_cosine`, and flag one per component to keep."""
    clusters = cluster_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine
    )
    return clusters.selectExpr(
        "vec_id", "n_links", "class_id AS component_id", "vec_id <=> class_id AS kept"
    )


def source_mixture(
    spark: SparkSession,
    data_dir: str,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle the documents so that each source is weighted by its size to the power `exponent`."""
    return mix_sources(
        read_table(spark, data_dir, "documents"),
        exponent=exponent,
        epochs=epochs,
        seed=seed,
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Assign documents to `n_shards` shards of nearly equal byte size, with identical texts in the same shard."""
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    assignments = assign_shards(
        read_table(spark, data_dir, "documents"), n_shards, carry=[checksum]
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack all documents into training sequences of related texts, and return the position of each piece."""
    return checksum_pieces(
        pack_related_documents(
            read_table(spark, data_dir, "documents"), tokenizer, settings
        )
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 64,
    scale: int = 256,
    settings: ClusteringSettings = ClusteringSettings(),
) -> DataFrame:
    """Run exact k-means on the embeddings that have `dimensions` components, quantized in steps of 1 / `scale`.

    A cluster's inertia is the sum of its squared distances. Centroid digests allow results to be compared across runs.
    """
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"), scale)
    assignments, centroids = cluster_vectors(
        vectors.filter(F.size("vector") == dimensions), settings
    )
    inertias = assignments.groupBy("cluster").agg(
        F.sum("distance").alias("cluster_inertia")
    )
    clusters = inertias.join(centroids, "cluster").select(
        *inertias.columns,
        assignments.agg(F.sum("distance")).scalar().alias("inertia"),
        F.expr(
            "sha2(array_join(centroid::array<string>, ','), 256) AS centroid_sha256"
        ),
    )
    return assignments.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", *clusters.columns[1:]
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece, appending EOS, and return digests of the ids and the decoded text."""
    model = PieceModel.read(model_path)
    return encode_texts(
        read_table(spark, data_dir, "documents"), model, add_eos=True
    ).select(
        "doc_id",
        F.expr("bigint(size(ids)) AS n_tokens"),
        F.expr("sha2(array_join(ids::array<string>, ' '), 256) AS ids_sha256"),
        F.sha2(decoded_text("ids", model), 256).alias("decoded_sha256"),
    )


def vector_codes(
    spark: SparkSession,
    data_dir: str,
    scale: int = 1024,
    settings: QuantizerSettings = QuantizerSettings(),
) -> DataFrame:
    """Quantize embeddings in steps of 1 / `scale`, compress each to a short code, and sum the error per label.

    Null labels form a single group. The codebook digest identifies which codes are compatible with each other.
    """
    vectors = quantize_embeddings(
        read_table(spark, data_dir, "embeddings"), scale, "label"
    )
    encoded, codebooks = compress_vectors(vectors, settings)
    labelled = encoded.withColumn("label", F.struct("label"))
    hex_width = len(f"{max(255, settings.entries - 1):x}")
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return lookup_join(
        labelled,
        labelled.groupBy("label").agg(F.sum("error").alias("label_error")),
        "label",
    ).selectExpr(
        "vec_id",
        f"lower(array_join(transform(codes, code -> lpad(hex(code), {hex_width}, '0')), '')) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )

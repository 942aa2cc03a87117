"""The operators of this subpackage, applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import (byte_pairs, centroids, decontamination, inner_products, language_model,
                            languages, licenses, merkle, mixture, near_duplicates, quality, token_counts,
                            url_filter)
from postlytics.operators.sequence import assign_sequence
from postlytics.sources.tables import read_table

URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicates of every document (see ``near_duplicates``)."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's url with the rule that decides on it, or the trained model's verdict.

    The urls that a rule decides are the labelled ones from which the model learns.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    url = F.coalesce("url", F.lit(""))
    rule = url_filter.longest_rule(url_filter.host_of(url), url_filter.path_of(url), URL_RULES)
    model = url_filter.train(pages.select("url", (rule["verdict"] == "block").alias("blocked")))
    return url_filter.filter_urls(pages, model, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document.

    A fifth of the documents, by the checksum of their id, is held out from training, so that the
    accuracy on unseen texts can be measured.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = languages.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        languages.predict(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document (see ``licenses.scan_licenses``)."""
    docs = read_table(spark, base_dir, "documents")
    return docs.select("doc_id", licenses.scan_licenses(F.col("text")).alias("found")).select(
        "doc_id", "found.*")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the ``labels`` table, and
    whether it is kept."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.train(docs, read_table(spark, base_dir, "labels"))
    return (docs.select("doc_id", quality.score(model, docs).alias("score"))
            .withColumn("kept", F.col("score") >= quality.KEEP_FROM))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that a mix of all sources takes, as large as the table itself.

    Sources in the order of their names, the null source last, weigh 1, 2, 3, 1, 2, 3 and so on.
    """
    docs = read_table(spark, base_dir, "documents")
    return mixture.mix(docs, cycled_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken")


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Weight 1, 2, 3, repeating, for the sources in the order of their code points, null last."""
    sources = docs.select("source").distinct()
    ordered = assign_sequence(sources, [F.col("source").asc_nulls_last()], "place")
    return ordered.select("source", (F.col("place") % 3 + 1).cast("double").alias("weight"))


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every line of every document (see ``token_counts``)."""
    return token_counts.section_tokens(read_table(spark, base_dir, "documents"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth embedding with all others.

    Components are taken as whole 64ths, rounded down, so that scores are exact.
    """
    embeddings = read_table(spark, base_dir, "embeddings")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    vectors = embeddings.select("vec_id", F.when(
        inner_products.all_finite(F.col("embedding")), whole).alias("vector"))
    found = inner_products.top_products(vectors, F.col("vec_id") % 20 == 0, k=20, id="vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"),
                        F.col("score").cast("long").alias("score"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places where documents hold an item of the ``benchmark`` table (see ``decontamination``)."""
    return decontamination.find_benchmark(read_table(spark, base_dir, "documents"),
                                          read_table(spark, base_dir, "benchmark"))


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document under a word-count and a context model.

    A tenth of the documents, by the checksum of their id, is held out from training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.score_texts(read_table(spark, base_dir, "documents"), held_out)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of tokens of every document, and digests of its token ids and of the text decoded from them.

    Two corpora that agree in these digests train a model on the same tokens.
    """
    codec = byte_pairs.Codec(spark)
    ids = read_table(spark, base_dir, "documents").select(
        "doc_id", codec.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")).cast("binary"), 256).alias("decoded_sha256"))


def verified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of the ``documents`` table, and the check of a copy of every row against it.

    In the copies, every second document, by the checksum of its id, has lost its line breaks; the proof must
    tell those that had any from the intact ones.
    """
    docs = read_table(spark, base_dir, "documents")
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.lit(False))
    meta = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.row_digest(*meta, F.col("text"))
    without_breaks = merkle.row_digest(*meta, F.replace("text", F.lit("\n"), F.lit("")))
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"),
                         F.when(changed, without_breaks).otherwise(leaf).alias("received"))
    manifest = merkle.build(leaves, "source", "doc_id", "leaf")
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["before"], x["after"])), "")
    root = F.lit(manifest.root).cast("string")
    return merkle.proofs(manifest).select(
        "doc_id", "leaf", "subroot", root.alias("root"),
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        merkle.fold(F.col("received"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def clustered_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 components, around 40 centroids moved five times.

    Components are taken as whole 256ths, rounded down, so that every run gives the same clusters. The first
    centroids are those with the smallest hashes of their ids.
    """
    embeddings = read_table(spark, base_dir, "embeddings").filter(
        (F.size("embedding") == 64) & inner_products.all_finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    members, found = centroids.cluster(embeddings.withColumn("whole", whole), drawn, k=40, dimensions=64,
                                       rounds=5, id="vec_id", vector="whole")
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = members.agg(F.sum("distance").alias("inertia")).first()["inertia"]
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    # One row for each of the 40 clusters.
    clusters = F.broadcast(sums.join(found, "cluster").select(
        "cluster", "cluster_inertia", digest.alias("centroid_sha256")))
    return members.join(clusters, "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia",
        F.lit(total).cast("long").alias("inertia"), "centroid_sha256")

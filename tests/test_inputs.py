"""Inputs of requests: repeated names, and upstream analyses that a request asks for."""

import os

from pyspark.sql import functions as F

from cohortspark.operators import extensions, results
from cohortspark.sources.catalog import Catalog
from tests.conftest import data_dir


def test_a_repeated_input_is_an_error_of_its_request(spark):
    cat = Catalog(spark, os.path.join(data_dir(), "sf0.001"))
    free = [pk for pk, a in results.application_specs(cat).items() if not a["dependencies"] and not a["inputs"]][0]
    requests = spark.createDataFrame([(i, free, [1], []) for i in range(4)], "request_id long, application_pk long, targets array<long>, references array<long>")
    given = spark.createDataFrame([(1, "bam", "/a", 5), (1, "bam", "/b", 6), (2, "bam", "/a", 5), (3, None, "/a", 5)],
                                  "request_id long, input_name string, value string, upstream_pk long")
    got = {r.request_pk: (r.inputs, r.error) for r in extensions.custom_inputs(cat, requests, lambda _: given).collect()}
    assert got == {0: ("{}", None), 1: (None, "repeated_input"), 2: ('{"bam":"/a"}', None), 3: (None, "unnamed_input")}


def test_requested_upstream_analyses_are_among_the_candidates_own(spark):
    analyses = spark.createDataFrame([(10, 1, "SUCCEEDED", [1], None, [7, 8]), (11, 1, "SUCCEEDED", [1], None, [7]), (12, 1, "SUCCEEDED", [1], None, None)],
                                     "pk long, application_pk long, status string, targets array<long>, references array<long>, upstream array<long>") \
        .withColumn("results", F.lit("{}"))
    requests = spark.createDataFrame([(1, [1], [7, 8]), (2, [1], [7]), (3, [1], None)], "request_id long, targets array<long>, upstream array<long>") \
        .withColumn("references", F.lit(None).cast("array<long>"))
    found = results.candidates(requests, analyses, [1], "bam").collect()
    assert {(r.request_id, r.candidate_pk) for r in found} == {(1, 10), (2, 10), (2, 11), (3, 10), (3, 11), (3, 12)}

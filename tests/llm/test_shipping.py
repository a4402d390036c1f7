"""Task code is pickled by value, so executors do not need the package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from starsift.llm import (
    hilbert,
    linking,
    lyndon,
    max_sketch,
    near_dedup,
    prefixes,
    quality,
    search,
    token_files,
    tokens,
    units,
    warc_records,
)
from starsift.storage import task_files


def test_task_code_unpickles_without_package_installed():
    task_objects = [
        quality.QualityModel,
        quality.follow_regularised_leader,
        near_dedup.DOCUMENT_BANDING,
        linking.link_buckets,
        prefixes._extract_prefixes,
        hilbert.Curves,
        tokens.TokenEncoder,
        token_files.pack_block,
        token_files.unpack_block,
        warc_records.salvage,
        task_files.open_file,
        units.UnitConfig,
        lyndon.maximal_runs,
        max_sketch.TopKAccumulator,
        search.term_counts,
    ]
    script = "import pickle, sys; sys.modules['starsift'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_objects),
        check=True,
    )

"""Call a user-supplied model from executors, caching replies to avoid paying for repeated calls."""

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausegrid.operators.common.keyed import prepare_for_skew_join
from clausegrid.operators.common.parallelism import repartition_by_key_hash
from clausegrid.operators.common.sieve import KeyPrefilter
from clausegrid.sources.files import open_folder
from clausegrid.sources.filesystem import Folder
from clausegrid.sources.scratch import materialize

# Takes a prompt and returns the reply. It is pickled, sent to the executors and called from multiple threads.
Model = Callable[[str], str]

CALLS_PER_TASK_SETTING = "spark.clausegrid.modelCallsPerTask"
DEFAULT_CALLS_PER_TASK = 4
SAVE_INTERVAL_SECONDS = 10

_REPLY_SCHEMA = "prompt_sha256 string, reply string"
_TABLE, _GATHERED = ".parquet", ".gathered"


@dataclass(frozen=True)
class NamedModel:
    """A model with a stable cache id. The caller guarantees that replies cached under this id came from this model.

    Change the id whenever anything that affects replies changes: the model version, settings or system prompt.
    """

    model_id: str
    ask: Model

    def __call__(self, prompt: str) -> str:
        return self.ask(prompt)


@dataclass(frozen=True)
class ModelCalls:
    """A model and its file-based reply cache, keyed by prompt hash.

    Tasks checkpoint replies incrementally, so a retried task or restarted job only sends uncached prompts. Identical
    prompts share one call. A call that raises is logged and not cached, and does not affect other calls.

    Only NamedModel replies are cached in `lasting_dir` for reuse across runs. Any other model is identified by a hash
    of its pickled code, arguments and state. That hash cannot detect external changes, such as on a server, so its
    replies are cached in `run_dir` and reused only when the same run restarts.
    """

    model: Model
    run_dir: str
    lasting_dir: str | None = None

    def with_replies(self, prompts: DataFrame) -> DataFrame:
        """Eagerly call the model for uncached prompts and replace `prompt` with `reply` (null if the call failed)."""
        spark = prompts.sparkSession
        hashed_prompts = materialize(
            prompts.withColumn("prompt_sha256", F.sha2("prompt", 256))
        )
        cache = _ReplyCache(
            spark, self._folder, KeyPrefilter(hashed_prompts, "prompt_sha256")
        )
        distinct_prompts = hashed_prompts.select(
            "prompt_sha256", "prompt"
        ).dropDuplicates(["prompt_sha256"])
        cache_misses = repartition_by_key_hash(
            distinct_prompts.join(cache.read(), "prompt_sha256", "left_anti"),
            "prompt_sha256",
        )
        threads = int(
            spark.conf.get(CALLS_PER_TASK_SETTING, str(DEFAULT_CALLS_PER_TASK))
        )
        call_model = partial(
            _call_model_on_batches,
            self.model,
            threads,
            f"{cache.uri}/{uuid.uuid4().hex}",
        )
        cache_misses.mapInArrow(call_model, "prompt_sha256 string").write.format(
            "noop"
        ).mode("append").save()
        cache.gather()
        return (
            hashed_prompts.drop("prompt")
            .join(cache.read(), "prompt_sha256", "left")
            .drop("prompt_sha256")
        )

    @cached_property
    def _folder(self) -> str:
        if not isinstance(self.model, NamedModel):
            return f"{self.run_dir}/model-{hashlib.sha256(cloudpickle.dumps(self.model)).hexdigest()}"
        sanitised_id = re.sub("[^A-Za-z0-9.-]", "_", self.model.model_id)
        digest = hashlib.sha256(self.model.model_id.encode())
        return f"{self.lasting_dir or self.run_dir}/model-{sanitised_id:.100}-{digest.hexdigest():.16}"


class _ReplyCache(Folder):
    """Cached replies for one model, filtered on read by `prefilter`.

    While a batch of calls runs, each task writes a small file to the batch directory every few seconds. These files
    are then compacted into a table, and the directory gets a marker so that they are not listed or read again.
    """

    def __init__(self, spark: SparkSession, path: str, prefilter: KeyPrefilter):
        super().__init__(spark, path)
        self._spark, self._wanted = spark, prefilter

    def read(self) -> DataFrame:
        """Return one cached reply per prompt. Replies to unrequested prompts are filtered out during the scan."""
        entries = self.find("*")
        names = [
            name for name in entries if name.endswith(_TABLE)
        ] + _list_uncompacted_batches(entries)
        if not names:
            return self._spark.createDataFrame([], _REPLY_SCHEMA).limit(0)
        cached_replies = self._wanted.candidates(self._scan(names))
        # Two attempts of a task may both have saved a reply, so deduplicate deterministically for consistent reads.
        return prepare_for_skew_join(
            cached_replies.groupBy("prompt_sha256").agg(F.min("reply").alias("reply"))
        )

    def gather(self) -> None:
        """Compact all batches, including interrupted ones. Failing before markers are written only leaves duplicates."""
        if batches := _list_uncompacted_batches(self.find("*")):
            self._scan(batches).hint("rebalance").write.parquet(
                f"{self.path}/{uuid.uuid4().hex}{_TABLE}"
            )
            for name in batches:
                self.create_marker(name + _GATHERED)

    def _scan(self, names: list[str]) -> DataFrame:
        reader = self._spark.read.schema(_REPLY_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(f"{self.path}/{name}" for name in names))


def _list_uncompacted_batches(entries: list[str]) -> list[str]:
    compacted = {
        name.removesuffix(_GATHERED) for name in entries if name.endswith(_GATHERED)
    }
    return [name for name in entries if "." not in name and name not in compacted]


class _TaskReplyCheckpoint:
    """Reply checkpoint files for the current task. `answered` holds the prompt hashes saved by earlier attempts."""

    def __init__(self, run_uri: str):
        self._filesystem, self._folder = open_folder(
            f"{run_uri}/{TaskContext.get().partitionId()}"
        )
        self._filesystem.create_dir(self._folder)
        self.answered: set[str] = set()
        for file in self._filesystem.get_file_info(FileSelector(self._folder)):
            if not file.base_name.startswith("."):
                checkpoint = pq.ParquetFile(
                    file.path, filesystem=self._filesystem
                ).read(["prompt_sha256"])
                self.answered.update(checkpoint["prompt_sha256"].to_pylist())

    def save(self, completed_futures: Mapping[str, Future]) -> None:
        """Write completed replies to a hidden file, then rename it so that readers never see a partial write."""
        rows = []
        for prompt_sha256, future in completed_futures.items():
            result = future.exception() or future.result()
            if isinstance(result, str):
                rows.append({"prompt_sha256": prompt_sha256, "reply": result})
            else:
                logging.getLogger(__name__).warning(
                    "The model gave no text for prompt %s: %r", prompt_sha256, result
                )
        if rows:
            filename = f"{uuid.uuid4().hex}.parquet"
            pq.write_table(
                pa.Table.from_pylist(rows),
                f"{self._folder}/.{filename}",
                filesystem=self._filesystem,
            )
            self._filesystem.move(
                f"{self._folder}/.{filename}", f"{self._folder}/{filename}"
            )


def _call_model_on_batches(
    model: Model, threads: int, run_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    checkpoint = _TaskReplyCheckpoint(run_uri)
    pool = ThreadPoolExecutor(threads)
    try:
        for batch in batches:
            prompts = zip(
                batch["prompt_sha256"].to_pylist(), batch["prompt"].to_pylist()
            )
            futures = {
                pool.submit(model, prompt): key
                for key, prompt in prompts
                if key not in checkpoint.answered
            }
            while futures:
                checkpoint.save(
                    {
                        futures.pop(future): future
                        for future in wait(futures, SAVE_INTERVAL_SECONDS).done
                    }
                )
            yield batch.select(["prompt_sha256"])
    finally:
        pool.shutdown(wait=False, cancel_futures=True)

"""Works off a queue of archive requests without calling twice for what is stored.

A call may cost money or count against a limit, and Spark repeats tasks that fail.  So a task
stores each reply in a journal, one small file in shared storage, before it makes the next
call, and looks there before it calls.  A repeated task goes on where the lost one stopped.
:func:`wxframe.plans.jobs.fetch_queue` then appends the replies to one table.
"""

from __future__ import annotations

import json
import re
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from threading import Thread
from time import sleep

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLIES = "request_id long, location_id long, attempts int, http_status int, body string"

# Gets a request's columns and the number of the call, from 1.  Returns status and body, or
# two None if no reply came.
Transport = Callable[[dict, int], tuple[int | None, str | None]]
NO_REPLY = (None, None)


def archive_call(url: str, timeout: float = 30.0) -> Transport:
    """Calls the archive endpoint ``url`` over HTTP."""
    def call(request: dict, attempt: int) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({k: request[k] for k in (
            "latitude", "longitude", "start_date", "end_date", "daily", "timezone")})
        try:
            with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, ConnectionError):
            return NO_REPLY
    return call


def replay(request: dict, attempt: int) -> tuple[int | None, str | None]:
    """Answers from recorded replies, which :func:`with_answers` adds to the requests."""
    for answer in request["answers"] or ():
        if answer["attempt"] == attempt and answer["http_status"] is not None:
            return answer["http_status"], answer["body"]
    return NO_REPLY


def with_answers(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """``requests`` with the recorded replies to each, for :func:`replay`."""
    answers = replies.groupBy("request_id").agg(
        F.collect_set(F.struct("attempt", "http_status", "body")).alias("answers"))
    return requests.join(answers, "request_id", "left")


class Journal:
    """One file for each finished request, in a folder that all executors share."""

    def __init__(self, folder: str):
        uri = re.sub(r"^(file:/+|/)", "file:///", folder).replace("s3a://", "s3://")
        self.files, self.folder = fs.FileSystem.from_uri(uri)

    def _path(self, request_id: int) -> tuple[str, str]:
        folder = f"{self.folder}/{request_id % 1000:03d}"
        return folder, f"{folder}/{request_id}.json"

    def find(self, request_id: int) -> dict | None:
        try:
            with self.files.open_input_stream(self._path(request_id)[1]) as file:
                return json.loads(file.read())
        except FileNotFoundError:
            return None

    def store(self, reply: dict) -> None:
        """The file gets its name once it is whole."""
        folder, path = self._path(reply["request_id"])
        self.files.create_dir(folder)
        part = f"{path}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(part) as file:
            file.write(json.dumps(reply).encode())
        self.files.move(part, path)


def _within(seconds: float, call: Callable[[], tuple]) -> tuple:
    """The call's result, or no reply once the time is up."""
    done = []

    def run():
        try:
            done.append((call(), None))
        except Exception as error:      # raised again below, in the task
            done.append((None, error))

    thread = Thread(target=run, daemon=True)
    thread.start()
    thread.join(seconds)
    result, error = done[0] if done else (NO_REPLY, None)
    if error:
        raise error
    return result


def is_final(status: int | None) -> bool:
    """Whether calling again is pointless: any reply but "too many requests" and server errors."""
    return status is not None and status != 429 and status < 500


def fetch_replies(requests: DataFrame, transport: Transport, journal: str, max_attempts: int = 3,
                  timeout: float = 60.0, pause: float = 0.0, tasks: int = 8) -> DataFrame:
    """One raw reply for each request_id of ``requests``, see ``REPLIES``.

    A request is called again after no reply, status 429 or a server error, ``max_attempts``
    times in all; ``pause`` seconds lie before the second call, twice as many before each
    further one.  The last call counts.  A call that takes over ``timeout`` seconds gives no
    reply.  ``tasks`` bounds how many calls run at once.  Requests found in the folder
    ``journal`` are not called."""
    def fetch(request: dict, attempt: int = 1) -> dict:
        status, body = _within(timeout, lambda: transport(request, attempt))
        if not is_final(status) and attempt < max_attempts:
            sleep(pause * 2 ** (attempt - 1))
            return fetch(request, attempt + 1)
        return {"request_id": request["request_id"], "location_id": request["location_id"],
                "attempts": attempt, "http_status": status, "body": body}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = Journal(journal)
        schema = pa.schema([("request_id", pa.int64()), ("location_id", pa.int64()), ("attempts", pa.int32()),
                            ("http_status", pa.int32()), ("body", pa.string())])
        for batch in batches:
            for request in batch.to_pylist():
                reply = done.find(request["request_id"])
                if reply is None:
                    reply = fetch(request)
                    done.store(reply)
                yield pa.RecordBatch.from_pylist([reply], schema)

    queue = requests.dropDuplicates(["request_id"]).repartition(tasks, "request_id")
    return queue.mapInArrow(work, REPLIES)

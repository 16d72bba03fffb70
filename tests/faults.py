"""Fault injection helpers that simulate a node failure partway through a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from pyspark import TaskContext

from erario.sources.folders import FileSystem


class Stopped(Exception):
    """Raised to simulate a job crash."""


def fail_first_attempt(
    task_function: Callable[..., Iterator],
) -> Callable[..., Iterator]:
    """Wrap a task function so that the first attempt of every task fails after producing all of its output."""

    def wrapper(*args: object) -> Iterator:
        yield from task_function(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    return wrapper


@contextmanager
def stopping_at_move(number: int) -> Iterator[None]:
    """Patch ``FileSystem.move`` so that the first ``number`` calls succeed and all later calls raise ``Stopped``."""
    original_move, counter = FileSystem.move, count()

    def failing_move(fs: FileSystem, source: str, target: str) -> None:
        if next(counter) >= number:
            raise Stopped
        original_move(fs, source, target)

    with mock.patch.object(FileSystem, "move", failing_move):
        yield

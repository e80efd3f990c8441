"""Run test modules in parallel processes, since one Spark session over tiny tables leaves most cores idle."""

from __future__ import annotations

import multiprocessing
import os
import queue
from collections.abc import Iterator
from itertools import chain, pairwise

import pytest
from _pytest.runner import runtestprotocol

_SPAWN_CONTEXT = multiprocessing.get_context("spawn")


class _Worker:
    """Pytest plugin that claims and runs test groups until no unclaimed group remains."""

    def __init__(self, groups: list[list[str]]):
        self.groups = groups
        self.taken = _SPAWN_CONTEXT.Value("i", 0)
        self.reports = _SPAWN_CONTEXT.Queue()

    def run(self, pytest_args: list[str]) -> None:
        os.dup2(os.open(os.devnull, os.O_WRONLY), 1)
        raise SystemExit(pytest.main(pytest_args, plugins=[self]))

    @pytest.hookimpl(tryfirst=True)
    def pytest_runtestloop(self, session: pytest.Session) -> bool:
        config = session.config
        items = {item.nodeid: item for item in session.items}
        for item, next_item in pairwise(
            chain((items[node_id] for node_id in self._claimed()), [None])
        ):
            phase_reports = runtestprotocol(item, log=False, nextitem=next_item)
            self.reports.put(
                [
                    config.hook.pytest_report_to_serializable(
                        config=config, report=report
                    )
                    for report in phase_reports
                ]
            )
        return True

    def _claimed(self) -> Iterator[str]:
        while True:
            with self.taken.get_lock():
                group_index, self.taken.value = self.taken.value, self.taken.value + 1
            if group_index >= len(self.groups):
                return
            yield from self.groups[group_index]


def run_in_parallel(
    session: pytest.Session, groups: list[list[pytest.Item]], num_workers: int
) -> None:
    """Run the test groups in ``num_workers`` new processes and report their results through this session."""
    config = session.config
    worker = _Worker([[item.nodeid for item in group] for group in groups])
    files = sorted({str(item.path) for item in session.items})
    pytest_args = [
        *files,
        f"--rootdir={config.rootpath}",
        f"--tb={config.option.tbstyle}",
        "-p",
        "no:cacheprovider",
    ]
    processes = [
        _SPAWN_CONTEXT.Process(target=worker.run, args=(pytest_args,), daemon=True)
        for _ in range(num_workers)
    ]
    for process in processes:
        process.start()
    for _ in session.items:
        for report_data in _next_report(worker.reports, processes):
            report = config.hook.pytest_report_from_serializable(
                config=config, data=report_data
            )
            config.hook.pytest_runtest_logreport(report=report)
        if session.shouldfail:
            raise session.Failed(session.shouldfail)


def _next_report(
    report_queue: multiprocessing.Queue, processes: list[multiprocessing.Process]
) -> list[dict]:
    while True:
        try:
            return report_queue.get(timeout=1)
        except queue.Empty:
            if any(process.exitcode for process in processes) or not any(
                process.is_alive() for process in processes
            ):
                raise RuntimeError(
                    "a test process ended before its tests did"
                ) from None

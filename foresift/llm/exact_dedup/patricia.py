"""A Patricia trie of byte strings that tracks each string's smallest identifier and can evict or spill subtrees."""

from __future__ import annotations

import heapq
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyarrow.fs import FileSystem

from foresift.llm.common.files import scratch_folder

# (string, smallest identifier, occurrence count)
Entry = tuple[bytes, int, int]

_NODE_BYTES = 400
_RECORD_FORMAT = "<qqq"
_FILE_BUFFER = 2**16


class _Node:
    """A trie node. ``label`` is the compressed edge from its parent; the node is terminal if ``copies`` is positive."""

    def __init__(self, label: bytes):
        self.label = label
        self.children = {}
        self.owner = 0
        self.copies = 0


def _common_prefix_length(label: bytes, key: bytes, start: int) -> int:
    length = min(len(label), len(key) - start)
    mismatches = np.frombuffer(label, np.uint8, length) != np.frombuffer(
        key, np.uint8, length, start
    )
    return int(mismatches.argmax()) if mismatches.any() else length


class PatriciaTrie:
    """An in-memory trie whose top-level subtrees are keyed by first byte (empty bytes for the empty string)."""

    def __init__(self):
        self.root = _Node(b"")
        self.subtree_bytes: Counter[bytes] = Counter()
        self.held_bytes = 0

    def insert(self, key: bytes, identifier: int, copies: int) -> None:
        node, depth = self.root, 0
        while node is self.root or depth < len(key):
            branch = key[depth : depth + 1]
            child = node.children.get(branch)
            if child is None:
                child = node.children[branch] = _Node(key[depth:])
                self.subtree_bytes[key[:1]] += len(child.label) + _NODE_BYTES
                self.held_bytes += len(child.label) + _NODE_BYTES
            elif not key.startswith(child.label, depth):
                split_node = node.children[branch] = _Node(
                    child.label[: _common_prefix_length(child.label, key, depth)]
                )
                child.label = child.label[len(split_node.label) :]
                split_node.children[child.label[:1]] = child
                child = split_node
            node, depth = child, depth + len(child.label)
        node.owner = min(node.owner, identifier) if node.copies else identifier
        node.copies += copies

    def heaviest(self) -> bytes:
        return self.subtree_bytes.most_common(1)[0][0]

    def detach(self, subtree: bytes) -> Iterator[Entry]:
        """Remove a top-level subtree, yielding its entries in byte order."""
        self.held_bytes -= self.subtree_bytes.pop(subtree, 0)
        stack = (
            [(b"", self.root.children.pop(subtree))]
            if subtree in self.root.children
            else []
        )
        while stack:
            prefix, node = stack.pop()
            path = prefix + node.label
            if node.copies:
                yield path, node.owner, node.copies
            stack.extend(
                (path, node.children[branch])
                for branch in sorted(node.children, reverse=True)
            )

    def absorb(self, entries: Iterable[Entry], memory_bytes: int) -> Iterator[Entry]:
        """Insert and merge entries. While over ``memory_bytes``, evict the largest subtree and yield its entries."""
        for entry in entries:
            self.insert(*entry)
            while self.held_bytes > memory_bytes:
                yield from self.detach(self.heaviest())

    def drain(self) -> Iterator[Entry]:
        for subtree in list(self.subtree_bytes):
            yield from self.detach(subtree)


class SpillingTrie(ExitStack):
    """A trie that spills its largest subtree as a sorted run when full. Spill files are deleted on context exit."""

    def __init__(self, memory_bytes: int, spill_folder: str):
        super().__init__()
        self.memory_bytes = memory_bytes
        self.spill_folder = spill_folder
        self.trie = PatriciaTrie()
        self.runs = defaultdict(list)
        self.files = None

    def extend(self, entries: Iterable[Entry]) -> None:
        for entry in entries:
            self.trie.insert(*entry)
            while self.trie.held_bytes > self.memory_bytes:
                self.files = self.files or self.enter_context(
                    scratch_folder(self.spill_folder)
                )
                subtree = self.trie.heaviest()
                self.runs[subtree].append(
                    f"subtree-{subtree.hex()}-{len(self.runs[subtree])}"
                )
                _write_run(
                    self.files, self.runs[subtree][-1], self.trie.detach(subtree)
                )

    def drain(self) -> Iterator[Entry]:
        """Yield exactly one entry per distinct string in byte order, merging each subtree with its spilled runs."""
        for subtree in sorted({*self.runs, *self.trie.subtree_bytes}):
            spilled_runs = (_read_run(self.files, name) for name in self.runs[subtree])
            for key, group in groupby(
                heapq.merge(self.trie.detach(subtree), *spilled_runs), itemgetter(0)
            ):
                _, identifiers, copies = zip(*group, strict=True)
                yield key, min(identifiers), sum(copies)


def _write_run(filesystem: FileSystem, name: str, entries: Iterable[Entry]) -> None:
    with filesystem.open_output_stream(name, buffer_size=_FILE_BUFFER) as sink:
        for key, identifier, copies in entries:
            sink.write(struct.pack(_RECORD_FORMAT, len(key), identifier, copies) + key)


def _read_run(filesystem: FileSystem, name: str) -> Iterator[Entry]:
    with filesystem.open_input_stream(name, buffer_size=_FILE_BUFFER) as source:
        while header := source.read(struct.calcsize(_RECORD_FORMAT)):
            length, identifier, copies = struct.unpack(_RECORD_FORMAT, header)
            yield source.read(length), identifier, copies

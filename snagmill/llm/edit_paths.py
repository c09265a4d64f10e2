"""Find the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

This is a shortest-path problem on a layered graph: one layer per turn, one node per state of the
pattern. A path's weight is packed into a single integer. The high digits hold the cost. A fixed
number of low octal digits hold the audit string (the edit codes), left-aligned and zero-padded.
Comparing weights therefore orders paths by cost and then by audit string, so ``min`` selects the
optimal path and the edits are decoded from its weight.

Consecutive layers can be merged into one with `condensed`, so long conversations can be solved in segments.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, DONE = range(5)

# Cost of each edit code (delete, insert, keep, reassign role), in ASCII order.
EDIT_COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATION_COST = 1

_DIGIT_BITS = 3
_TO_DIGITS = str.maketrans("DIKR", "1234")
_TO_LETTERS = str.maketrans("1234", "DIKR")
# A third consecutive insertion would only return to the state reached after the first.
_MAX_INSERTS = 2


class Edge(NamedTuple):
    """A state transition through a layer. ``digits`` encodes its audit string as non-zero octal digits."""

    source: int
    target: int
    cost: int
    digits: str


class Edit(NamedTuple):
    """An edit to the turn at index ``place`` (None for an insertion), with the ``role`` it assigns, if any."""

    letter: str
    place: int | None
    role: str | None


Layer = Sequence[Edge]


def find_best_paths(layers: Sequence[Layer], target: int) -> dict[int, Edge]:
    """Return the optimal path through all layers from each state that can reach ``target``."""
    max_digits = sum(max(len(edge.digits) for edge in layer) for layer in layers)
    audit_bits = _DIGIT_BITS * max_digits
    audit_mask = (1 << audit_bits) - 1
    weights = {target: 0}
    for layer in reversed(layers):
        next_weights, weights = weights, {}
        for source, next_state, cost, digits in layer:
            if next_state in next_weights:
                suffix_weight = next_weights[next_state]
                shift = _DIGIT_BITS * len(digits)
                prefix = ((suffix_weight >> audit_bits) + cost) << shift | int(
                    digits, 8
                )
                weight = (
                    prefix << (audit_bits - shift)
                    | (suffix_weight & audit_mask) >> shift
                )
                weights[source] = min(weight, weights.get(source, weight))
    return {
        source: Edge(
            source, target, weight >> audit_bits, f"{weight & audit_mask:o}".rstrip("0")
        )
        for source, weight in weights.items()
    }


def condensed(layers: Sequence[Layer]) -> list[Edge]:
    """Merge layers into one, replacing each audit string with its rank among paths from the same source state.

    No audit string that the next layer can extend is a prefix of another, since each ends with the last
    turn's edit code. The ranks therefore order complete paths the same way as the audit strings.
    """
    paths = [
        path
        for target in range(DONE + 1)
        for path in find_best_paths(layers, target).values()
    ]
    return [
        path._replace(
            digits=str(
                sum(
                    other.source == path.source and other.digits <= path.digits
                    for other in paths
                )
            )
        )
        for path in paths
    ]


def crossings(
    layers: Sequence[Layer], source: int, target: int
) -> list[tuple[int, int]]:
    """Return the optimal path's entry and exit states for each `condensed` layer."""
    states = [source]
    for position, (layer, digit) in enumerate(
        zip(layers, find_best_paths(layers, target)[source].digits), 1
    ):
        # Terminating adds no edit code, so an edge to DONE may share its rank with another edge.
        candidates = {
            edge.target
            for edge in layer
            if (edge.source, edge.digits) == (states[-1], digit)
        }
        states.append(target if position == len(layers) else min(candidates))
    return list(zip(states, states[1:]))


def turn_layers(shape: str) -> list[Layer]:
    """Build the layers for a ``shape``, which has two characters per turn: the initials of its role and defect type."""
    return [
        _build_turn_layer(role, fault) for role, fault in zip(shape[::2], shape[1::2])
    ]


def find_min_cost_edits(
    shape: str, source: int = START, target: int = DONE
) -> tuple[int, list[Edit]]:
    """Return the cost and edits of the optimal path through the turns of a ``shape``."""
    path = find_best_paths(turn_layers(shape), target)[source]
    edits, state, turn_index = [], source, 0
    for edit_code in path.digits.translate(_TO_LETTERS):
        role = _expected_role(state) if edit_code in "IR" else None
        edits.append(Edit(edit_code, None if edit_code == "I" else turn_index, role))
        if edit_code != "D":
            state = _next_state(state, role[0] if role else shape[2 * turn_index])
        turn_index += edit_code != "I"
    return path.cost, edits


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _next_state(state: int, role_initial: str) -> int | None:
    """Return the state after a turn with the given role initial, or None if the transition is invalid."""
    if role_initial == _expected_role(state)[0]:
        return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return AFTER_SYSTEM if (state, role_initial) == (START, "s") else None


def _enumerate_insertions(state: int) -> Iterator[tuple[str, int]]:
    for count in range(_MAX_INSERTS + 1):
        yield "I" * count, state
        state = _next_state(state, _expected_role(state)[0])


@cache
def _build_turn_layer(role: str, fault: str) -> Layer:
    """Build one turn's edges: leading insertions, the turn's own edit and, on edges to DONE, trailing insertions."""
    edges = []

    def add_edge(source: int, target: int, edit_codes: str) -> None:
        cost = sum(map(EDIT_COSTS.get, edit_codes)) + TRUNCATION_COST * (
            fault == "t" and "D" not in edit_codes
        )
        edges.append(Edge(source, target, cost, edit_codes.translate(_TO_DIGITS)))

    for source in range(DONE):
        for leading_inserts, state in _enumerate_insertions(source):
            retain_edits = (
                {}
                if fault in "bd"
                else {
                    "K": _next_state(state, role),
                    "R": _next_state(state, _expected_role(state)[0]),
                }
            )
            for edit_code, target in {"D": state, **retain_edits}.items():
                if target is not None:
                    add_edge(source, target, leading_inserts + edit_code)
                    for trailing_inserts, final_state in _enumerate_insertions(target):
                        if final_state in (START, AFTER_ASSISTANT):
                            add_edge(
                                source,
                                DONE,
                                leading_inserts + edit_code + trailing_inserts,
                            )
    return [
        path
        for target in range(DONE + 1)
        for path in find_best_paths([edges], target).values()
    ]

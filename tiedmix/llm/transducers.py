"""Deterministic weighted finite-state transducers. Weights are summed along a path."""

from collections.abc import Callable, Hashable, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition: the next state, the output symbol and the weight."""

    state: Hashable
    output: Hashable
    weight: float = 0.0


class Transducer(NamedTuple):
    """A start state and a transition function that maps a state and an input symbol to an arc."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]


def compose(*transducers: Transducer) -> Transducer:
    """Compose transducers so that the output of each one is the input of the next."""

    def transition(states: tuple, symbol: Hashable) -> Arc:
        next_states, total_weight = [], 0.0
        for transducer, state in zip(transducers, states):
            state, symbol, weight = transducer.arc(state, symbol)
            next_states.append(state)
            total_weight += weight
        return Arc(tuple(next_states), symbol, total_weight)

    return Transducer(tuple(transducer.start for transducer in transducers), transition)


def build_transition_table(
    transducer: Transducer, alphabet: Sequence[Hashable]
) -> list[list[Arc]]:
    """Return arcs indexed by state and symbol. Reachable states are numbered from 0 (the start)."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    table = []
    while len(table) < len(states):
        arcs = [transducer.arc(states[len(table)], symbol) for symbol in alphabet]
        for arc in arcs:
            if state_ids.setdefault(arc.state, len(states)) == len(states):
                states.append(arc.state)
        table.append([arc._replace(state=state_ids[arc.state]) for arc in arcs])
    return table

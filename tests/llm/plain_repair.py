"""A plain search for the cheapest repair of one conversation, to hold the parallel one against."""

import hashlib
import heapq

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(rows, faults):
    """Dijkstra's search; the heap's order makes the first result the one with the least audit."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, state, said = heapq.heappop(heap)
        if i == len(rows) and state in ("", "a"):
            return cost, audit, said
        if (i, state) in seen:
            continue
        seen.add((i, state))
        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT:
                heapq.heappush(heap, (cost + 5, audit + "I", i, role[0], (*said, role + ":")))
        if i < len(rows):
            (_, role, text), fault = rows[i], faults[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state, said))
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                if (state, role[:1]) in NEXT:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[:1], (*said, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if (state, new[0]) in NEXT:
                        heapq.heappush(heap, (cost + 1 + extra, audit + "R", i + 1, new[0], (*said, f"{new}:{text}")))


def expected(rows):
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, said = cheapest(rows, faults)
    digest = hashlib.sha256("\n".join(said).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)

import math


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    return v


def bag(rows):
    """Rows as a sorted list of normalised tuples, for order-free comparison."""
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def union_find_components(pairs):
    """Phone -> (smallest phone of its component, phones in it), by union-find."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, c in pairs:
        if p is None or p == "":
            continue
        find(("0", p))
        if c is not None:
            a, b = find(("0", p)), find(("1", c))
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for node in list(parent):
        if node[0] == "0":
            groups.setdefault(find(node), []).append(node[1])
    out = {}
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            out[m] = (smallest, len(members))
    return out

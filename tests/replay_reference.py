"""Plain-Python replay of the lane acceptance policy, used to check the Spark fold."""


def replay(runs, proposals, tolerance=-0.05, success=0.05, target=1.0, retain=3):
    """runs: dicts run_id, start_smiles, start_score, lanes; proposals: dicts.
    Returns rows (run_id, kind, lane, iteration, smiles, score)."""
    by_lane = {}
    seen = set()
    for p in proposals:
        key = (p["run_id"], p["lane"], p["iteration"])
        if key in seen:
            continue
        seen.add(key)
        by_lane.setdefault((p["run_id"], p["lane"]), []).append(p)
    out = []
    for run in runs:
        s0 = run["start_score"]
        emitted = []
        for lane in range(run["lanes"]):
            b, bs, bi, k = s0, run["start_smiles"], 0, 0
            for p in sorted(by_lane.get((run["run_id"], lane), []), key=lambda q: q["iteration"]):
                x, r = p["score"], p["rules_passed"] or 0
                if x is None:
                    k += 1
                elif k >= retain:
                    emitted.append(("local_optima", p["iteration"], lane, p["smiles"], x))
                    if x - b >= tolerance + tolerance / k and r > 0:
                        b, bs, bi, k = x, p["smiles"], p["iteration"], 0
                    else:
                        k += 1
                elif x - s0 >= target:
                    emitted.append(("optimized", p["iteration"], lane, p["smiles"], x))
                    b, bs, bi = x, p["smiles"], p["iteration"]
                elif x - b >= success and r >= 2:
                    b, bs, bi = x, p["smiles"], p["iteration"]
                else:
                    k += 1
            out.append((run["run_id"], "final", lane, bi, bs, b))
        first = {}
        for kind, it, lane, smi, x in sorted(emitted, key=lambda e: (e[1], e[2])):
            first.setdefault((kind, smi, x), (run["run_id"], kind, lane, it, smi, x))
        out.extend(first.values())
    return out

"""Ridge analysis of one greyscale fingerprint image, in NumPy.

These are the per-image steps of the builtin extractor; Spark runs them inside
tasks, one Arrow batch of images at a time. Everything works on blocks of
``BLOCK`` x ``BLOCK`` pixels:

- *direction*: the ridge direction of each block from the image gradients
  (least-squares orientation over the block and its neighbours),
- *contrast*: the grey-level spread of each block; low contrast is background,
- *flow*: the coherence of the gradients; low coherence means no clear ridges,
- *curvature*: how much the direction turns against the neighbouring blocks,
  high near cores and deltas,
- *quality*: 0 (unusable) to 4 (good) from the three maps above.

Ridges are found by smoothing each pixel along its block's ridge direction and
comparing it with the local mean, then thinned to one-pixel lines. Minutiae are
the line pixels with one neighbouring line (ridge endings) or three (ridge
bifurcations). Angles follow the image's own axes: ``theta`` is the angle of
``(dx, dy)`` with ``y`` pointing down the rows, in degrees 0-359.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

# Block size in pixels and the thresholds of the block maps.
BLOCK = 8
MIN_CONTRAST = 12.0      # grey-level standard deviation below which a block is background
MIN_COHERENCE = 0.25     # gradient coherence below which a block has no clear flow
MAX_TURN = 0.35          # mean doubled-angle disagreement with neighbours marking high curvature
SMOOTH_TAPS = 4          # pixels on each side smoothed along the ridge direction
MEAN_RADIUS = 7          # half-width of the local mean window used to binarise
MIN_SEPARATION = 6       # minutiae closer than this (pixels) are removed as pairs of artefacts
TRACE_STEPS = 7          # skeleton pixels followed from a minutia to find its direction
EDGE_MARGIN = 6          # minutiae this close to the image border are dropped

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_END = b"\x00\x00\x00\x00IEND\xaeB`\x82"


class ImageError(ValueError):
    """The bytes are not an image the extractor can read."""


def _unfilter(raw: bytes, width: int, height: int, bpp: int) -> np.ndarray:
    stride = width * bpp
    if len(raw) < height * (stride + 1):
        raise ImageError("truncated image data")
    rows = np.frombuffer(raw, dtype=np.uint8, count=height * (stride + 1)).reshape(height, stride + 1)
    kinds, lines = rows[:, 0], rows[:, 1:].reshape(height, width, bpp)
    if kinds.max(initial=0) > 4:
        raise ImageError(f"unknown PNG filter {kinds.max()}")
    # One row and column of zeros stand above and left of the image.
    out = np.zeros((height + 1, width + 1, bpp), dtype=np.int32)
    if not np.isin(kinds, (3, 4)).any():
        for r in range(height):
            line = np.cumsum(lines[r], axis=0, dtype=np.int32) if kinds[r] == 1 else lines[r]
            out[r + 1, 1:] = (line + out[r, 1:] if kinds[r] == 2 else line) & 0xFF
        return out[1:, 1:].astype(np.uint8)
    # A pixel depends on those left, above and above left, so each diagonal is decoded at once.
    for d in range(height + width - 1):
        y = np.arange(max(0, d - width + 1), min(height, d + 1))
        x = d - y
        left, up, corner = out[y + 1, x], out[y, x + 1], out[y, x]
        to_left, to_up, to_corner = abs(up - corner), abs(left - corner), abs(left + up - 2 * corner)
        nearest = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.choose(kinds[y][:, None], [np.zeros_like(left), left, up, (left + up) >> 1, nearest])
        out[y + 1, x + 1] = (lines[y, x] + guess) & 0xFF
    return out[1:, 1:].astype(np.uint8)


def decode_png(data: bytes | None) -> np.ndarray:
    """An 8-bit PNG as a 2-D float array of grey levels (colour is averaged)."""
    if not data:
        raise ImageError("empty file")
    data = bytes(data)
    if not data.startswith(PNG_SIGNATURE):
        raise ImageError("not a PNG")
    if not data.endswith(PNG_END):
        raise ImageError("truncated PNG")
    pos, header, idat = 8, None, []
    while pos + 8 <= len(data):
        (size,) = struct.unpack(">I", data[pos:pos + 4])
        kind = data[pos + 4:pos + 8]
        body = data[pos + 8:pos + 8 + size]
        if len(body) < size:
            raise ImageError("truncated PNG chunk")
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            break
        pos += 12 + size
    if header is None or not idat:
        raise ImageError("PNG without header or data")
    width, height, depth, colour, _, _, interlace = header
    channels = {0: 1, 2: 3, 4: 2, 6: 4}.get(colour)
    if depth != 8 or channels is None or interlace:
        raise ImageError(f"unsupported PNG (depth {depth}, colour type {colour}, interlace {interlace})")
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error as ex:
        raise ImageError(f"corrupt PNG data: {ex}") from None
    pixels = _unfilter(raw, width, height, channels).reshape(height, width, channels).astype(np.float32)
    grey = pixels[..., :3].mean(axis=2) if channels >= 3 else pixels[..., 0]
    return grey


def _box(a: np.ndarray, radius: int) -> np.ndarray:
    """Mean over a (2 radius + 1)^2 window, edges replicated (integral image)."""
    p = np.pad(a, radius + 1, mode="edge").cumsum(0).cumsum(1)
    k = 2 * radius + 1
    s = p[k:, k:] - p[:-k, k:] - p[k:, :-k] + p[:-k, :-k]
    return s[: a.shape[0], : a.shape[1]] / (k * k)


def _block_sum(a: np.ndarray, nby: int, nbx: int) -> np.ndarray:
    return a[: nby * BLOCK, : nbx * BLOCK].reshape(nby, BLOCK, nbx, BLOCK).sum(axis=(1, 3))


def _neighbour_sum(a: np.ndarray) -> np.ndarray:
    p = np.pad(a, 1, mode="edge")
    return sum(p[1 + dy: 1 + dy + a.shape[0], 1 + dx: 1 + dx + a.shape[1]]
               for dy in (-1, 0, 1) for dx in (-1, 0, 1))


def block_maps(img: np.ndarray) -> dict[str, np.ndarray]:
    """Direction (radians, 0-pi), contrast, coherence, turn and the derived 0/1 and quality maps."""
    nby, nbx = img.shape[0] // BLOCK, img.shape[1] // BLOCK
    p = np.pad(img, 1, mode="edge")
    gx = (p[:-2, 2:] + 2 * p[1:-1, 2:] + p[2:, 2:]) - (p[:-2, :-2] + 2 * p[1:-1, :-2] + p[2:, :-2])
    gy = (p[2:, :-2] + 2 * p[2:, 1:-1] + p[2:, 2:]) - (p[:-2, :-2] + 2 * p[:-2, 1:-1] + p[:-2, 2:])
    gxx = _neighbour_sum(_block_sum(gx * gx, nby, nbx))
    gyy = _neighbour_sum(_block_sum(gy * gy, nby, nbx))
    gxy = _neighbour_sum(_block_sum(gx * gy, nby, nbx))
    # Doubled-angle gradient vector; the ridge runs across the gradient.
    c2, s2 = gxx - gyy, 2 * gxy
    direction = (0.5 * np.arctan2(s2, c2) + np.pi / 2) % np.pi
    coherence = np.hypot(c2, s2) / (gxx + gyy + 1e-9)
    tiles = img[: nby * BLOCK, : nbx * BLOCK].reshape(nby, BLOCK, nbx, BLOCK)
    contrast = tiles.std(axis=(1, 3))
    low_contrast = contrast < MIN_CONTRAST
    low_flow = ~low_contrast & (coherence < MIN_COHERENCE)
    # Turn: 1 - |mean unit doubled-angle vector| over the 3x3 neighbourhood.
    ux, uy = np.cos(2 * direction), np.sin(2 * direction)
    valid = (~low_contrast & ~low_flow).astype(np.float64)
    n = _neighbour_sum(valid)
    mean_len = np.hypot(_neighbour_sum(ux * valid), _neighbour_sum(uy * valid)) / np.maximum(n, 1)
    turn = np.where(n > 0, 1 - mean_len, 0.0)
    high_curve = ~low_contrast & ~low_flow & (turn > MAX_TURN)
    quality = np.full((nby, nbx), 4, dtype=np.int8)
    quality[high_curve] = 2
    quality[low_flow] = 1
    quality[low_contrast] = 0
    # Blocks next to a worse block lose one level (down to 3).
    pq = np.pad(quality, 1, mode="edge")
    worst = np.min([pq[1 + dy: 1 + dy + nby, 1 + dx: 1 + dx + nbx]
                    for dy in (-1, 0, 1) for dx in (-1, 0, 1)], axis=0)
    quality = np.where((quality == 4) & (worst < 3), 3, quality).astype(np.int8)
    return {"direction": direction, "contrast": contrast, "coherence": coherence, "turn": turn,
            "lcm": low_contrast, "lfm": low_flow, "hcm": high_curve, "qm": quality}


def binarise(img: np.ndarray, maps: dict[str, np.ndarray]) -> np.ndarray:
    """Ridge pixels (True) of the foreground: smoothed along the ridge, darker than the local mean."""
    h, w = img.shape
    nby, nbx = maps["qm"].shape
    by = np.minimum(np.arange(h) // BLOCK, nby - 1)
    bx = np.minimum(np.arange(w) // BLOCK, nbx - 1)
    theta = maps["direction"][by[:, None], bx[None, :]]
    ys, xs = np.mgrid[0:h, 0:w]
    acc = np.zeros_like(img)
    for k in range(-SMOOTH_TAPS, SMOOTH_TAPS + 1):
        yy = np.clip(np.rint(ys + k * np.sin(theta)).astype(int), 0, h - 1)
        xx = np.clip(np.rint(xs + k * np.cos(theta)).astype(int), 0, w - 1)
        acc += img[yy, xx]
    along = acc / (2 * SMOOTH_TAPS + 1)
    ridge = along < _box(along, MEAN_RADIUS)
    foreground = (maps["qm"] > 0)[by[:, None], bx[None, :]]
    return ridge & foreground


def _neighbours(b: np.ndarray) -> list[np.ndarray]:
    """The 8 neighbours P2..P9 (clockwise from north) of every pixel, zero outside."""
    p = np.pad(b, 1)
    h, w = b.shape
    at = lambda dy, dx: p[1 + dy: 1 + dy + h, 1 + dx: 1 + dx + w]
    return [at(-1, 0), at(-1, 1), at(0, 1), at(1, 1), at(1, 0), at(1, -1), at(0, -1), at(-1, -1)]


def thin(ridge: np.ndarray) -> np.ndarray:
    """One-pixel-wide ridge lines (Zhang-Suen thinning, both sub-steps vectorised)."""
    b = ridge.astype(np.uint8)
    changed = True
    while changed:
        changed = False
        for step in (0, 1):
            n = _neighbours(b)
            count = sum(n)
            cycle = n + n[:1]
            transitions = sum(((cycle[i] == 0) & (cycle[i + 1] == 1)).astype(np.uint8) for i in range(8))
            p2, p4, p6, p8 = n[0], n[2], n[4], n[6]
            if step == 0:
                side = (p2 * p4 * p6 == 0) & (p4 * p6 * p8 == 0)
            else:
                side = (p2 * p4 * p8 == 0) & (p2 * p6 * p8 == 0)
            drop = (b == 1) & (count >= 2) & (count <= 6) & (transitions == 1) & side
            if drop.any():
                b[drop] = 0
                changed = True
    return b.astype(bool)


_STEPS = [(-1, 0), (-1, 1), (0, 1), (1, 1), (1, 0), (1, -1), (0, -1), (-1, -1)]


def _trace(skel: np.ndarray, y: int, x: int, first: tuple[int, int]) -> tuple[int, int]:
    """Follow the line from (y, x) through neighbour ``first`` for TRACE_STEPS pixels."""
    h, w = skel.shape
    seen = {(y, x)}
    cy, cx = y + first[0], x + first[1]
    for _ in range(TRACE_STEPS - 1):
        seen.add((cy, cx))
        nxt = None
        for dy, dx in sorted(_STEPS, key=lambda s: abs(s[0]) + abs(s[1])):
            ny, nx = cy + dy, cx + dx
            if 0 <= ny < h and 0 <= nx < w and skel[ny, nx] and (ny, nx) not in seen:
                nxt = (ny, nx)
                break
        if nxt is None:
            break
        cy, cx = nxt
    return cy, cx


def _angle(dx: float, dy: float) -> int:
    return int(np.rint(np.degrees(np.arctan2(dy, dx)))) % 360


def find_minutiae(skel: np.ndarray, maps: dict[str, np.ndarray]) -> list[tuple[int, int, int, int, str]]:
    """(x, y, theta, quality, kind) of each ridge ending ('RIG') and bifurcation ('BIF').

    An ending points along its ridge towards the open end; a bifurcation points
    from its stem towards the fork.
    """
    h, w = skel.shape
    n = _neighbours(skel.astype(np.uint8))
    cycle = n + n[:1]
    crossing = sum(np.abs(cycle[i].astype(int) - cycle[i + 1]) for i in range(8)) // 2
    qm, contrast = maps["qm"], maps["contrast"]
    nby, nbx = qm.shape
    # Keep minutiae at least two blocks inside the print: ridges end at its border.
    pq = np.pad(qm, 2)
    inner = np.min([pq[2 + dy: 2 + dy + nby, 2 + dx: 2 + dx + nbx]
                    for dy in range(-2, 3) for dx in range(-2, 3)], axis=0) > 0
    ys, xs = np.nonzero(skel & ((crossing == 1) | (crossing == 3)))
    found = []
    for y, x in zip(ys.tolist(), xs.tolist()):
        if not (EDGE_MARGIN <= y < h - EDGE_MARGIN and EDGE_MARGIN <= x < w - EDGE_MARGIN):
            continue
        byk, bxk = min(y // BLOCK, nby - 1), min(x // BLOCK, nbx - 1)
        if not inner[byk, bxk]:
            continue
        branches = [(dy, dx) for dy, dx in _STEPS if skel[y + dy, x + dx]]
        ends = [_trace(skel, y, x, s) for s in branches]
        vectors = [(ex - x, ey - y) for ey, ex in ends]
        if crossing[y, x] == 1:
            vx, vy = vectors[0]
            theta, kind = _angle(-vx, -vy), "RIG"
        else:
            if len(vectors) < 3:
                continue
            unit = [np.array(v, dtype=float) / max(np.hypot(*v), 1e-9) for v in vectors]
            # The stem is the branch most opposed to the other two.
            stem = min(range(len(unit)), key=lambda i: float(unit[i] @ sum(u for j, u in enumerate(unit) if j != i)))
            theta, kind = _angle(-unit[stem][0], -unit[stem][1]), "BIF"
        reliability = min(1.0, float(contrast[byk, bxk]) / 64.0)
        quality = int(np.clip(np.rint(qm[byk, bxk] / 4 * 60 + 40 * reliability), 1, 100))
        found.append((x, y, theta, quality, kind))
    if len(found) > 1:
        pts = np.array([(f[0], f[1]) for f in found], dtype=float)
        d = np.hypot(pts[:, None, 0] - pts[None, :, 0], pts[:, None, 1] - pts[None, :, 1])
        np.fill_diagonal(d, np.inf)
        keep = d.min(axis=1) >= MIN_SEPARATION
        found = [f for f, k in zip(found, keep) if k]
    return found


def _grid(a: np.ndarray) -> str:
    return "\n".join(" ".join(str(int(v)) for v in row) for row in a) + "\n"


def direction_codes(maps: dict[str, np.ndarray]) -> np.ndarray:
    """Ridge direction of each block in 16 steps of 11.25 degrees (0 along +x); -1 where unusable."""
    codes = np.rint(maps["direction"] / (np.pi / 16)).astype(int) % 16
    return np.where(maps["qm"] <= 1, -1, codes)


def extract(png: bytes | None) -> dict[str, object]:
    """The eight outputs of one image: ``brw`` bytes and seven texts.

    ``brw`` is the binarised image, one byte per pixel in row order (0 for
    ridge, 255 elsewhere). ``dm``, ``lcm``, ``lfm``, ``hcm`` and ``qm`` hold one
    line per block row with one value per block. ``min`` lists each minutia as
    ``x y theta quality kind`` after a count line, and ``xyt`` as
    ``x y theta quality``, in row order of the image.
    """
    img = decode_png(png)
    if img.shape[0] < 3 * BLOCK or img.shape[1] < 3 * BLOCK:
        raise ImageError(f"image too small ({img.shape[1]}x{img.shape[0]})")
    maps = block_maps(img)
    ridge = binarise(img, maps)
    skel = thin(ridge)
    minutiae = find_minutiae(skel, maps)
    brw = np.where(ridge, 0, 255).astype(np.uint8).tobytes()
    return {
        "brw": brw,
        "dm": _grid(direction_codes(maps)),
        "hcm": _grid(maps["hcm"]),
        "lcm": _grid(maps["lcm"]),
        "lfm": _grid(maps["lfm"]),
        "qm": _grid(maps["qm"]),
        "min": f"{len(minutiae)}\n" + "".join(f"{x} {y} {t} {q} {k}\n" for x, y, t, q, k in minutiae),
        "xyt": "".join(f"{x} {y} {t} {q}\n" for x, y, t, q, _ in minutiae),
    }


def orientation_features(png: bytes | None, grid: int = 4) -> list[float]:
    """A fixed-length summary of the ridge flow for pattern classification.

    Over a ``grid`` x ``grid`` partition of the print's bounding box: the mean
    doubled-angle direction vector (cos, sin) and the mean turn of each cell;
    then the share of print blocks with high curvature, low flow, and the
    Poincare index counts of core-like (+1/2) and delta-like (-1/2) points.
    """
    img = decode_png(png)
    maps = block_maps(img)
    qm = maps["qm"]
    fg = qm > 0
    rows, cols = np.nonzero(fg)
    if rows.size == 0:
        return [0.0] * (3 * grid * grid + 4)
    r0, r1, c0, c1 = rows.min(), rows.max() + 1, cols.min(), cols.max() + 1
    ux, uy = np.cos(2 * maps["direction"]), np.sin(2 * maps["direction"])
    usable = (qm > 1).astype(float)
    feats: list[float] = []
    re = np.linspace(r0, r1, grid + 1).round().astype(int)
    ce = np.linspace(c0, c1, grid + 1).round().astype(int)
    for i in range(grid):
        for j in range(grid):
            sl = (slice(re[i], max(re[i + 1], re[i] + 1)), slice(ce[j], max(ce[j + 1], ce[j] + 1)))
            wgt = usable[sl]
            n = wgt.sum()
            feats += [float((ux[sl] * wgt).sum() / n) if n else 0.0,
                      float((uy[sl] * wgt).sum() / n) if n else 0.0,
                      float((maps["turn"][sl] * wgt).sum() / n) if n else 0.0]
    # Poincare index around each 2x2 block corner: sum of direction changes / pi.
    d = maps["direction"]
    loop = [d[:-1, :-1], d[:-1, 1:], d[1:, 1:], d[1:, :-1], d[:-1, :-1]]
    total = np.zeros_like(loop[0])
    for a, b in zip(loop, loop[1:]):
        step = b - a
        step = (step + np.pi / 2) % np.pi - np.pi / 2
        total += step
    index = np.rint(total / np.pi * 2) / 2
    ok = usable[:-1, :-1] * usable[:-1, 1:] * usable[1:, 1:] * usable[1:, :-1] > 0
    n_fg = float(fg.sum())
    feats += [float(maps["hcm"].sum()) / n_fg, float(maps["lfm"].sum()) / n_fg,
              float(((index == 0.5) & ok).sum()), float(((index == -0.5) & ok).sum())]
    return feats

"""Reference AES-GCM (FIPS 197, NIST SP 800-38D), slow but independent of the JVM implementation."""

import base64
import binascii
import hashlib
from functools import cache, reduce
from operator import xor

# Test-only keys. The sample tables are encrypted with KEY.
KEY = bytes(range(32))
NEW_KEY = bytes(range(32, 64))


def encrypt_text(plaintext, key=KEY, iv=None):
    """Encrypt text to base64(IV + ciphertext + tag), using a deterministic IV if none is given."""
    iv = iv or hashlib.sha256(plaintext.encode()).digest()[:12]
    ciphertext = _apply_keystream(key, iv, plaintext.encode())
    return base64.b64encode(
        iv + ciphertext + _compute_auth_tag(key, iv, ciphertext)
    ).decode()


def decrypt_text(encoded, key=KEY):
    """Decrypt a base64-encoded value, or return None if it is malformed or fails authentication."""
    try:
        raw = base64.b64decode(encoded, validate=True)
    except (binascii.Error, TypeError, ValueError):
        return None
    iv = raw[:12]
    ciphertext = raw[12:-16]
    tag = raw[-16:]
    if len(raw) < 28 or tag != _compute_auth_tag(key, iv, ciphertext):
        return None
    return _apply_keystream(key, iv, ciphertext).decode()


def _xtime(byte):
    return (byte << 1) ^ 0x11B if byte & 0x80 else byte << 1


@cache
def _build_sbox():
    powers = [1]
    for _ in range(254):
        powers.append(powers[-1] ^ _xtime(powers[-1]))
    inverses = {0: 0} | {power: powers[-i] for i, power in enumerate(powers)}
    return [
        reduce(
            xor,
            ((inverses[b] * 0x101 << shift >> 8) & 0xFF for shift in range(5)),
            0x63,
        )
        for b in range(256)
    ]


@cache
def _expand_key(key):
    words = [list(key[i : i + 4]) for i in range(0, 32, 4)]
    rcon = 1
    for i in range(8, 60):
        word = [_build_sbox()[b] for b in words[-1]] if i % 4 == 0 else words[-1]
        if i % 8 == 0:
            word = [word[1] ^ rcon, word[2], word[3], word[0]]
            rcon = _xtime(rcon)
        words.append(list(map(xor, words[i - 8], word)))
    return [sum(words[i : i + 4], []) for i in range(0, 60, 4)]


def _encrypt_block(key, block):
    round_keys, sbox = _expand_key(key), _build_sbox()
    state = list(map(xor, block, round_keys[0]))
    for round_index in range(1, 15):
        state = [sbox[state[i * 5 % 16]] for i in range(16)]
        if round_index < 14:
            columns = [state[i : i + 4] for i in range(0, 16, 4)]
            state = [
                c[i] ^ reduce(xor, c) ^ _xtime(c[i] ^ c[i - 3])
                for c in columns
                for i in range(4)
            ]
        state = list(map(xor, state, round_keys[round_index]))
    return bytes(state)


def _apply_keystream(key, iv, data):
    keystream = b"".join(
        _encrypt_block(key, iv + (i + 2).to_bytes(4))
        for i in range(len(data) // 16 + 1)
    )
    return bytes(map(xor, data, keystream))


def _compute_auth_tag(key, iv, ciphertext):
    hash_key = int.from_bytes(_encrypt_block(key, bytes(16)))
    ghash = 0
    padded = (
        ciphertext + bytes(-len(ciphertext) % 16) + (len(ciphertext) * 8).to_bytes(16)
    )
    for start in range(0, len(padded), 16):
        factor = ghash ^ int.from_bytes(padded[start : start + 16])
        ghash = 0
        shifted = hash_key
        for bit in reversed(range(128)):
            ghash ^= shifted if factor >> bit & 1 else 0
            shifted = (shifted >> 1) ^ (0xE1 << 120 if shifted & 1 else 0)
    return (ghash ^ int.from_bytes(_encrypt_block(key, iv + (1).to_bytes(4)))).to_bytes(
        16
    )

import base64


def b64(text: str | bytes) -> str:
    """Standard padded base64 of text (UTF-8) or bytes."""
    raw = text.encode("utf-8") if isinstance(text, str) else text
    return base64.b64encode(raw).decode("ascii")

"""End-to-end jobs run by a scheduler. Each reads its inputs, applies business logic and writes the results."""

"""End-to-end jobs: each is a pure DataFrame function plus a runner that reads,
checks, writes and reports counts. Runners never collect rows; counts come from
`DataFrame.observe` on the write itself or from one aggregate."""

"""Row-wise and aggregate expressions. All of them run inside the JVM."""

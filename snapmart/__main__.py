from snapmart.cli import main

main()

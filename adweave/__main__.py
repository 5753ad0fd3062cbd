from adweave.cli import main

main()
